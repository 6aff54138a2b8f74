"""Shards of near-equal bytes by histogram sort.

A distributed sort whose splitters are found by counting, not by sampling.
Rows are ordered by a 63-bit key. Candidate key boundaries (probes) are laid
over the key range and one aggregation counts the exact bytes and rows below
each of them. Where no probe comes close enough to a wanted split, the
interval around it gets finer probes, until every splitter is within
tolerance. Only then are the rows themselves exchanged, once.

The key holds 40 bits of the text's hash, then 23 bits of the row id's hash.
Equal texts therefore lie next to each other and share a shard, unless a
group of copies is larger than the tolerance allows: such a group is split
between its rows, so one text that fills a third of the corpus cannot
overload a shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.tables import free_names, written

#: Keys of one group of equal texts.
GROUP_SPAN = 1 << 23
KEY_SPAN = 1 << 63


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text; a null text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def order_key(text: Column, row_id: Column) -> Column:
    """Place of a row in the sorted order, as a long from 0 to 2^63 - 1."""
    group = F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 24)
    return F.shiftleft(group, 23).bitwiseOR(F.shiftrightunsigned(F.xxhash64(row_id), 41))


def _longs(values: list[int]) -> Column:
    """A constant array; one folded literal however many values it has."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def boundaries_up_to(boundaries: list[int], key: Column) -> Column:
    """How many of the sorted ``boundaries`` are at most ``key`` (binary search)."""
    if not boundaries:
        return F.lit(0)
    size, sorted_values = len(boundaries), _longs(boundaries)
    steps = _longs([1 << b for b in reversed(range(size.bit_length()))])

    def take(found: Column, step: Column) -> Column:
        ahead = (found + step).cast("int")
        # least() keeps the lookup inside the array where the step overshoots
        fits = (ahead <= size) & (F.get(sorted_values, F.least(ahead, F.lit(size)) - 1) <= key)
        return F.when(fits, ahead).otherwise(found)

    return F.aggregate(steps, F.lit(0), take)


def find_splitters(
    keys: DataFrame, parts: int, tolerance: float = 0.02, probes: int = 16
) -> tuple[list[int], list[int]]:
    """Splitters that cut ``keys`` (columns ``key``, ``size``) into ``parts`` of near-equal size.

    Returns the ``parts - 1`` splitters, ascending, and the exact number of
    rows of each part. Every splitter is at most ``tolerance`` of a part away
    from its ideal place, unless a single key is larger than that. The
    driver holds a few probes per part, never rows.
    """
    below = {0: (0, 0)}  # boundary -> exact (size, rows) of the keys below it

    def count(edges: list[int]) -> None:
        found = keys.groupBy(boundaries_up_to(edges, F.col("key")).alias("b")).agg(
            F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")
        )
        at = {r["b"]: (r["size"], r["rows"]) for r in found.collect()}
        size, rows = at.get(0, (0, 0))
        for i, edge in enumerate(edges, 1):
            below[edge] = (size, rows)
            size, rows = size + at.get(i, (0, 0))[0], rows + at.get(i, (0, 0))[1]
        below[KEY_SPAN] = (size, rows)

    def edges_within(low: int, high: int, pieces: int) -> list[int]:
        step = max(1, (high - low) // pieces)
        if high - low > GROUP_SPAN:  # keep to the edges between groups while there are any
            step = -(-step // GROUP_SPAN) * GROUP_SPAN
            low = low // GROUP_SPAN * GROUP_SPAN
        return list(range(low + step, high, step))

    count(edges_within(0, KEY_SPAN, probes * parts))
    total = below[KEY_SPAN][0]
    goals = [total * i / parts for i in range(1, parts)]
    allowed = tolerance * total / parts
    while True:
        edges = sorted(below)
        chosen, finer, i = [], set(), 0
        for goal in goals:
            while below[edges[i + 1]][0] < goal:
                i += 1
            low, high = edges[i], edges[i + 1]
            best = min((low, high), key=lambda e: abs(below[e][0] - goal))
            chosen.append(best)
            if abs(below[best][0] - goal) > allowed and high - low > 1:
                finer.update(edges_within(low, high, probes))
        if not finer:
            break
        count_from = {e: below[e] for e in edges}
        count(sorted(finer | {e for e in edges if 0 < e < KEY_SPAN}))
        below.update(count_from)
    rows = [0, *(below[s][1] for s in chosen), below[KEY_SPAN][1]]
    return chosen, [b - a for a, b in zip(rows, rows[1:])]


def shard_by_bytes(
    docs: DataFrame,
    shards: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    tolerance: float = 0.02,
    part_bytes: int = 1 << 29,
) -> DataFrame:
    """Sort ``docs`` into ``shards`` of near-equal bytes.

    Returns all columns of ``docs`` plus ``size`` (UTF-8 bytes of the text
    plus 1), ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).
    A shard is one Spark partition per ``part_bytes``, each in key order.

    Null and empty texts count one byte. Repeated rows keep a slot each. An
    empty table gives an empty result. Columns of ``docs`` already named
    ``size``, ``shard`` or ``slot`` are replaced.
    """
    key, part = free_names(docs, "key", "part")
    docs = docs.drop("size", "shard", "slot").withColumns({
        "size": text_bytes(F.col(text_col)) + 1,
        key: order_key(F.col(text_col), F.col(id_col)),
    })
    keys = written(docs.select(F.col(key).alias("key"), "size"), "shard_keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    parts_per_shard = max(1, round(total / shards / part_bytes))
    parts = shards * parts_per_shard
    splitters, rows = find_splitters(keys, parts, tolerance)
    before = [
        sum(rows[p // parts_per_shard * parts_per_shard : p]) for p in range(parts)
    ]  # rows of the same shard in earlier parts
    placed = (
        docs.withColumn(part, boundaries_up_to(splitters, F.col(key)))
        .repartitionById(parts, F.col(part))
        .sortWithinPartitions(key, id_col)
    )
    # the low 33 bits of this id count the rows of a partition from 0
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return placed.withColumns({
        "shard": F.floor(F.col(part) / parts_per_shard).cast("int"),
        "slot": row + F.get(_longs(before), F.col(part)),
    }).drop(key, part)
