"""Merging a batch into a table state: upserts, insert-ignore, appends and
surrogate keys. Each is a pure function from (target, batch) to the next
state; writing that state is the caller's job (see ``plans.store``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .select import By, first_per_key


def _non_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def _agreeing(batch: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key; an error at run time where rows of one key differ."""
    row = F.struct(*batch.columns)
    same = F.col("_low").eqNullSafe(F.col("_high"))
    conflict = F.concat(F.lit("conflicting rows for key "), F.to_json(F.struct(*[F.col(f"_low.{k}") for k in keys])))
    return (
        batch.groupBy(*keys).agg(F.min(row).alias("_low"), F.max(row).alias("_high"))
        .select(F.when(same, F.col("_low")).otherwise(F.raise_error(conflict)).alias("_row"))
        .select("_row.*")
    )


def upsert(
    target: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[By] | None = None,
) -> DataFrame:
    """Insert new keys and replace the whole row of matched ones.

    The batch is first reduced to one row per key: the first under ``order``
    (the latest, for a "last write wins" load). Without an order, rows that
    share a key but differ end the job with an error. Target rows whose key
    the batch does not carry stay. NULL keys never match, so NULL-key rows of
    both sides are all kept.
    """
    keys = list(keys)
    keyed = batch.where(_non_null(keys))
    keyed = _agreeing(keyed, keys) if order is None else first_per_key(keyed, keys, order)
    nulls = batch.where(~_non_null(keys))
    incoming = keyed.unionByName(nulls)
    if target is None:
        return incoming
    kept = target.join(keyed.select(*keys), keys, "left_anti")
    return kept.unionByName(incoming.select(*target.columns))


def insert_ignore(
    target: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[By],
) -> DataFrame:
    """``INSERT ... ON CONFLICT DO NOTHING``: existing keys win, and inside
    the batch the first row per key under ``order`` wins. NULL-key rows are
    all kept."""
    keys = list(keys)
    keyed = first_per_key(batch.where(_non_null(keys)), keys, order)
    nulls = batch.where(~_non_null(keys))
    if target is not None:
        keyed = keyed.join(target.select(*keys), keys, "left_anti")
    out = keyed.unionByName(nulls)
    return out if target is None else target.unionByName(out.select(*target.columns))


def append_new_rows(target: DataFrame | None, batch: DataFrame, compare: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` (distinct on ``compare``) not already in ``target``.

    Rows match when every ``compare`` column is equal, NULL matching NULL.
    Returns only the rows to append, so appending them twice is impossible.
    """
    compare = list(compare)
    fresh = batch.dropDuplicates(compare)
    if target is None:
        return fresh
    t = target.select(*[F.col(c).alias(f"_t{i}") for i, c in enumerate(compare)])
    cond = F.lit(True)
    for i, c in enumerate(compare):
        cond = cond & F.col(c).eqNullSafe(F.col(f"_t{i}"))
    return fresh.join(t, cond, "left_anti")


def dense_sequence(
    df: DataFrame, order: Sequence[Column], start: Column | int = 1, name: str = "id"
) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order`` without a one-task window.

    Rows are range-partitioned and sorted; each partition numbers its rows
    locally (``monotonically_increasing_id`` counts up inside a partition)
    and adds the number of rows in all earlier partitions, taken from a
    per-partition count. Only that count (one row per partition) is
    combined in one place, so this scales to any dimension size.
    ``order`` must be a total order (break ties on a unique column). The
    sorted rows are checkpointed: sorted a second time for the counts, they
    could fall into other partitions.
    """
    start_col = start if isinstance(start, Column) else F.lit(start)
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    tagged = sorted_df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    # monotonically_increasing_id puts the partition index in the upper 31 bits
    tagged = tagged.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_pid",
        (
            F.sum("_size").over(
                Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
            )
        ).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (start_col + F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_pid", "_mid", "_local", "_offset")
    )


def assign_surrogate_keys(
    target: DataFrame | None,
    batch: DataFrame,
    natural_key: str,
    order: Sequence[Column],
    id_col: str = "id",
) -> DataFrame:
    """Give dimension members not yet in ``target`` new serial ids.

    Members already present keep their id; new members are numbered from
    ``max(id) + 1`` in ``order``. Returns the new members with ``id_col``.
    """
    if target is None:
        return dense_sequence(batch, order, 1, id_col)
    new = batch.join(target.select(natural_key), natural_key, "left_anti")
    # one scalar: the largest id in use
    top = target.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]
    return dense_sequence(new, order, int(top) + 1, id_col)


def upsert_members(
    target: DataFrame | None, members: DataFrame, natural_key: str, load: Column, id_col: str = "id"
) -> DataFrame:
    """Next state of a dimension whose members keep their ids for good.

    ``members`` holds one row per member of this load. A member that
    ``target`` knows by ``natural_key`` keeps its id and takes the new
    attributes; a new one gets the next free id, in key order, unless
    ``members`` brings ids of its own; ``added`` is the ``load`` that first
    had it. Members that the load lacks stay as they are, and those with a
    NULL key are left out. Applying a load again changes nothing.
    """
    members = members.where(F.col(natural_key).isNotNull())
    if id_col in members.columns:
        new = members
        if target is not None:
            new = members.join(target.select(natural_key), natural_key, "left_anti")
    else:
        new = assign_surrogate_keys(target, members, natural_key, [F.col(natural_key).asc()], id_col)
    new = new.withColumn("added", load)
    if target is None:
        return upsert(None, new, [natural_key])
    lasting = target.select(*{natural_key: 0, id_col: 0, "added": 0})
    attributes = members.drop(*({id_col} - {natural_key}))
    known = attributes.join(lasting, natural_key)
    return upsert(target, known.unionByName(new), [natural_key])
