"""Choosing rows per key.

``first_per_key`` keeps one row per key under a full ordering. When every
ordering term runs the same direction it is planned as a single
``max``/``min`` over a struct, which Spark aggregates partially on the map
side: a key holding a third of all rows is reduced inside each input
partition before the shuffle, so no task ever sees the whole hot group.
Mixed directions fall back to ``row_number() == 1``, which Catalyst plans
with a partial ``WindowGroupLimit`` before the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class By:
    """One ordering term: column, direction and where NULLs go."""

    col: str
    desc: bool = False
    nulls_first: bool | None = None  # default: SQL rule, NULLs last ascending, first descending

    def nulls_first_resolved(self) -> bool:
        return self.desc if self.nulls_first is None else self.nulls_first

    def sort_expr(self) -> Column:
        c = F.col(self.col)
        nf = self.nulls_first_resolved()
        if self.desc:
            return c.desc_nulls_first() if nf else c.desc_nulls_last()
        return c.asc_nulls_first() if nf else c.asc_nulls_last()


def asc(col: str, nulls_first: bool = False) -> By:
    return By(col, False, nulls_first)


def desc(col: str, nulls_first: bool = False) -> By:
    """Descending; by default NULL sorts lowest (last), the usual 'greatest wins'."""
    return By(col, True, nulls_first)


def _encode(term: By, for_max: bool) -> list[Column]:
    c = F.col(term.col)
    nf = term.nulls_first_resolved()
    # Spark orders a NULL struct field below any value.
    null_wins = nf  # the NULL row is chosen first
    if for_max:
        return [c.isNull(), c] if null_wins else [c]
    return [c] if null_wins else [c.isNull(), c]


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[By],
) -> DataFrame:
    """One row per distinct ``keys`` value: the first under ``order``.

    Remaining ties go to the greatest whole row, so the result is
    deterministic. NULL keys form their own group, as in ``GROUP BY``.
    """
    keys = list(keys)
    cols = df.columns
    directions = {t.desc for t in order}
    if len(directions) <= 1:
        for_max = not order or order[0].desc
        parts: list[Column] = []
        place: dict[str, str] = {}
        for i, t in enumerate(order):
            for j, e in enumerate(_encode(t, for_max)):
                parts.append(e.alias(f"_o{i}_{j}"))
            place.setdefault(t.col, f"_o{i}_{j}")  # the value itself comes last
        # tied rows agree in the ordering columns, so only the others are
        # compared further, and long texts are carried once
        for i, c in enumerate(cols):
            if c not in place:
                parts.append(F.col(c).alias(f"_c{i}"))
                place[c] = f"_c{i}"
        packed = F.struct(*parts)
        agg = F.max(packed) if for_max else F.min(packed)
        picked = df.groupBy(*keys).agg(agg.alias("_pick"))
        return picked.select(*[F.col(f"_pick.{place[c]}").alias(c) for c in cols])
    w = Window.partitionBy(*keys).orderBy(
        *[t.sort_expr() for t in order], *[F.col(c).desc_nulls_last() for c in cols]
    )
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def dedupe(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows, or distinct values of ``cols``."""
    return (df.select(*cols) if cols else df).distinct()
