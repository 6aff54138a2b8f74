"""How a chain of filters shares out its removals, for every order of the filters.

Which filters a document fails is a mask. Each mask maps to one wide integer
with a 64-bit field per order and step, holding 1 where that step removes the
document. The integers add up per part of the corpus without one field ever
running into the next, and everything reported is read off their sums.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

_FAULTS = ["few_words", "repetitive", "capitals", "marks"]
_FIELD = 64  # no count of rows needs more bits
_CAPITALS, _MARKS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"


@F.pandas_udf(StructType([StructField(fault, BooleanType()) for fault in _FAULTS]))
def text_faults(texts: pd.Series) -> pd.DataFrame:
    """What is wrong with each text: under 100 words, under 80 % of them distinct,
    over 10 % of its characters A-Z, or any of the marks ``#$%&*|``.

    Words are runs without ASCII white space. A null text counts as empty.
    """

    def faults(text: str | None) -> tuple[bool, bool, bool, bool]:
        letters = (text or "").encode()
        words = letters.split()
        capitals = len(letters) - len(letters.translate(None, _CAPITALS))
        return (
            len(words) < 100,
            100 * len(set(words)) < 80 * len(words),
            100 * capitals > 10 * len(text or ""),
            len(letters.translate(None, _MARKS)) < len(letters),
        )

    return pd.DataFrame(map(faults, texts), columns=_FAULTS)


def mark_copies(rows: DataFrame, id_col: str, digest_col: str, copy_col: str) -> DataFrame:
    """Add ``copy_col``: whether a row with a smaller id has the same digest.

    Rows meet their group's smallest id on digest and id together, so a large
    group of copies is spread over all tasks. A row without an id is no copy,
    nor does it make others copies.
    """
    first = rows.where(F.col(id_col).isNotNull()).groupBy(digest_col).agg(F.min(id_col).alias(id_col))
    found = rows.join(first.withColumn(copy_col, F.lit(False)), [digest_col, id_col], "left")
    return found.withColumn(copy_col, F.coalesce(copy_col, F.col(id_col).isNotNull()))


class StepCounters:
    """Wide integers with a field for each step of each order of ``filters``."""

    def __init__(self, filters: int) -> None:
        self.orders = np.array(list(permutations(range(filters))))
        self.packed = [self._pack(mask) for mask in range(1 << filters)]

    def _pack(self, mask: int) -> int:
        """1 in the field of every step that removes documents which fail the filters in ``mask``."""
        fails = (mask >> self.orders) & 1
        removed = fails.astype("<u8") * (np.cumsum(fails, axis=1) == 1)
        return int.from_bytes(removed.tobytes(), "little")

    def removed(self, masks: Sequence[int], counts: Sequence[int]) -> np.ndarray:
        """Removals per order and step, given how many documents have each mask."""
        total = sum(count * self.packed[mask] for mask, count in zip(masks, counts))
        return np.frombuffer(total.to_bytes(self.orders.size * _FIELD // 8, "little"), "<i8").reshape(self.orders.shape)


def audit_filters(
    judged: DataFrame, filters: dict[str, Column], part: Column, losses: dict[str, Column] | None = None
) -> DataFrame:
    """Count what every filter removes at every step of every order, per part.

    ``filters`` maps a one-letter name to the condition under which a row
    fails; ``losses`` maps a column name to a kind of rows whose removals are
    counted apart. A condition that is null counts as false. n filters have
    n! orders, so keep to seven or fewer.

    Returns ``part`` (null: empty), ``filter_order`` (names, applied left to
    right), ``step`` (from 1) and the counts ``kept`` after it, ``removed`` by
    it, ``redundant`` (would fail but were removed earlier), ``unique_fails``
    (fail this filter alone), one column per loss, and ``shapley`` (removals
    by this filter, summed over all orders). An empty table has no parts.
    """
    names, lost_kinds = list(filters), list(losses or {})
    mask = sum((F.coalesce(f, F.lit(False)).cast("int") * (1 << i) for i, f in enumerate(filters.values())), F.lit(0))
    marks = [F.coalesce(kind, F.lit(False)).alias(f"loss_{i}") for i, kind in enumerate((losses or {}).values())]
    counted = judged.select(F.coalesce(part.cast("string"), F.lit("")).alias("part"), mask.alias("mask"), *marks)
    counted = counted.groupBy(*counted.columns).agg(F.count("*").alias("rows"))  # at most 2^(filters + losses) rows a part

    def report(rows: pd.DataFrame) -> pd.DataFrame:
        counters = StepCounters(len(names))
        orders, steps = counters.orders, len(names)
        removed = counters.removed(rows["mask"].tolist(), rows["rows"].tolist())
        fails, alone, shapley = (np.zeros(steps, np.int64) for _ in range(3))
        fails[orders[:, 0]] = removed[:, 0]  # the first filter removes all that fail it
        alone[orders[:, -1]] = removed[:, -1]  # the last one those that fail no other
        np.add.at(shapley, orders, removed)
        columns = {
            "part": rows["part"].iloc[0],
            "filter_order": np.repeat(["".join(names[i] for i in order) for order in orders], steps),
            "step": np.tile(np.arange(1, steps + 1), len(orders)),
            "kept": (rows["rows"].sum() - np.cumsum(removed, axis=1)).ravel(),
            "removed": removed.ravel(),
            "redundant": (fails[orders] - removed).ravel(),
            "unique_fails": alone[orders].ravel(),
        }
        for i, loss in enumerate(lost_kinds):
            lost = rows[rows[f"loss_{i}"]]
            columns[loss] = counters.removed(lost["mask"].tolist(), lost["rows"].tolist()).ravel()
        return pd.DataFrame(columns | {"shapley": shapley[orders].ravel()})

    counts = ["kept", "removed", "redundant", "unique_fails", *lost_kinds, "shapley"]
    schema = StructType(
        [StructField("part", StringType()), StructField("filter_order", StringType()), StructField("step", IntegerType())]
        + [StructField(c, LongType()) for c in counts]
    )
    return counted.groupBy("part").applyInPandas(report, schema)
