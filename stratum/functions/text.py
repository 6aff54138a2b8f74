"""Text and label expressions used by the warehouse loads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_code(col: Column) -> Column:
    """Leftmost run of digits, at most its first six, as an integer.

    'x12345678' gives 123456, 'A.007' gives 7, 'abc' and NULL give NULL.
    """
    return F.regexp_substr(col, F.lit("[0-9]{1,6}")).cast("int")


def truncate_text(col: Column, n: int) -> Column:
    """First ``n`` characters, as an explicit ``varchar(n)`` cast cuts them."""
    return F.substring(col, 1, n)


def concat_names(first: Column, last: Column) -> Column:
    """First name, one space, last name; a NULL part counts as empty text."""
    return F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit("")))


def decode(col: Column, mapping: dict[str, str], default: str) -> Column:
    """Map exact codes to labels; unknown codes and NULL get ``default``."""
    expr = None
    for code, label in mapping.items():
        expr = (F.when(col == code, label) if expr is None else expr.when(col == code, label))
    return expr.otherwise(default) if expr is not None else F.lit(default)


def ratio(num: Column, den: Column) -> Column:
    """Floating-point division; NULL when the denominator is zero or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def char_length(col: Column) -> Column:
    """Number of characters (code points)."""
    return F.char_length(col)
