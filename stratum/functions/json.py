"""Column expressions over JSON text, built on Spark's VARIANT type.

Staging keeps JSON as text; these helpers parse it once into a VARIANT and
read typed leaves from it. All of them stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# VARIANT type names that hold a JSON integer (as opposed to a decimal, a
# float or a numeric string).
INTEGER_VARIANT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse(col: Column | str) -> Column:
    """Parse JSON text to a VARIANT; NULL for NULL or malformed text."""
    return F.try_parse_json(F.col(col) if isinstance(col, str) else col)


def with_parsed(df: DataFrame, col: str, name: str) -> DataFrame:
    """Adds the parsed JSON text of ``col`` as ``name``.

    The value comes out of a generator, so later filters and columns read it
    instead of each parsing the text again.
    """
    return df.select("*", F.explode(F.array(parse(col))).alias(name))


def normalized(col: Column | str) -> Column:
    """Canonical JSON text of a value: object keys sorted, white space removed.

    Two texts have equal normalized forms exactly when they hold the same JSON
    value regardless of key order and spacing; array order and string case
    still count. NULL for NULL or malformed text.
    """
    return F.to_json(parse(col))


def is_malformed(col: Column | str) -> Column:
    """True when the text is present but is not valid JSON."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & parse(c).isNull()


def is_object(v: Column) -> Column:
    """True when the VARIANT holds an object; its fields aren't looked at."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def is_array(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("ARRAY"), F.lit(False))


def field(v: Column, path: str) -> Column:
    """The VARIANT at ``path`` (``$.a.b``); NULL when missing."""
    return F.try_variant_get(v, path, "variant")


def is_integer(v: Column) -> Column:
    """True when the VARIANT holds a JSON integer."""
    return F.coalesce(
        F.schema_of_variant(v).isin(*INTEGER_VARIANT_TYPES), F.lit(False)
    )


def integer_field(v: Column, path: str) -> Column:
    """Integer at ``path`` as bigint, NULL unless it is a JSON integer."""
    x = field(v, path)
    return F.when(is_integer(x), F.try_variant_get(x, "$", "bigint"))


def text_field(v: Column, path: str) -> Column:
    """Leaf at ``path`` as text: strings as they are, numbers as their text,
    nested values as JSON text; NULL when missing or JSON null."""
    return F.try_variant_get(v, path, "string")


def typed_field(v: Column, path: str, spark_type: str) -> Column:
    """Leaf at ``path`` cast to ``spark_type``; NULL when missing or not castable."""
    return F.try_variant_get(v, path, spark_type)


def json_text_field(v: Column, path: str) -> Column:
    """Value at ``path`` as canonical JSON text, NULL when missing or JSON null."""
    x = field(v, path)
    return F.when(x.isNotNull() & ~F.is_variant_null(x), F.to_json(x))


def elements(v: Column, path: str = "$") -> Column:
    """Array at ``path`` as ``array<variant>``; NULL when missing or not an array."""
    return F.try_variant_get(v, path, "array<variant>")
