"""Schema checks: column types and length limits, with violations kept.

Rows that break a limit are split off with the column, value and reason
instead of failing the load, so they can be fixed at the source.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def not_integer_text(col: str, kind: str = "bigint") -> Column:
    """True when the text is present but not an integer that type ``kind`` holds."""
    return F.col(col).isNotNull() & F.col(col).try_cast(kind).isNull()


def split_violations(
    df: DataFrame,
    limits: Mapping[str, int] | None = None,
    integer_text: Mapping[str, str] | None = None,
    unique: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that fit a table's columns and rows that don't.

    ``limits`` gives the most characters per column, ``integer_text`` the
    integer type that a text column must fit, ``unique`` the columns no two
    fitting rows may share (NULLs are never equal). The second frame has the
    offending row plus ``reason``: the first failing check, ``'<col> longer
    than <n>'``, ``'<col> not integer'`` or ``'repeated <cols>'``.
    """
    limits = dict(limits or {})
    reason = F.lit(None).cast("string")
    for c, kind in reversed(list((integer_text or {}).items())):
        reason = F.when(not_integer_text(c, kind), F.lit(f"{c} not integer")).otherwise(reason)
    for c, n in reversed(list(limits.items())):
        reason = F.when(
            F.coalesce(F.char_length(F.col(c)) > n, F.lit(False)), F.lit(f"{c} longer than {n}")
        ).otherwise(reason)
    tagged = df.withColumn("reason", reason)
    if unique:
        keys = tagged.where("reason is null").groupBy(*unique).agg(F.count("*").alias("_rows")).where("_rows > 1")
        repeated = F.col("reason").isNull() & F.col("_rows").isNotNull()
        tagged = tagged.join(keys, list(unique), "left").select(
            *df.columns, F.when(repeated, F.lit(f"repeated {', '.join(unique)}")).otherwise(F.col("reason")).alias("reason")
        )
    return (
        tagged.where(F.col("reason").isNull()).drop("reason"),
        tagged.where(F.col("reason").isNotNull()),
    )


def as_rejected(rows: DataFrame, table: str) -> DataFrame:
    """Rows with a ``reason`` in the one form all tables share: ``table``,
    ``reason`` and ``record``, the rest of the row as JSON."""
    record = F.to_json(F.struct(*[c for c in rows.columns if c != "reason"]), {"ignoreNullFields": "false"})
    return rows.select(F.lit(table).alias("table"), "reason", record.alias("record"))
