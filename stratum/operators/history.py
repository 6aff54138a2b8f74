"""Versioned tables: slowly changing dimensions (type 2) and change logs.

Two forms of every operation:

* bulk (``versions_from_loads``, ``group_versions_from_loads``): given one
  snapshot per key and load for many loads at once, produce the whole
  history in one pass. Applying loads oldest first, a key opens a version
  exactly when its snapshot differs from its previous present snapshot, so
  the sequential fold becomes a ``lag`` over the key's loads: one shuffle by
  key, no driver loop, no per-load job.
* incremental (``scd2_merge``, ``scd2_merge_groups``, ``append_changes``):
  given the current table state and one load, produce the next state. Used
  by daily runs, restarts and streams. Rows no newer than the key's current
  version are ignored, so replaying a load changes nothing.

Both forms give the same table; tests check the fold against the bulk form.
Comparison columns are compared NULL-safely; callers pass canonical forms
(for JSON, ``functions.json.normalized``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _all_equal(left: Sequence[Column], right: Sequence[Column]) -> Column:
    cond = F.lit(True)
    for a, b in zip(left, right):
        cond = cond & a.eqNullSafe(b)
    return cond


def versions_from_loads(
    snapshots: DataFrame,
    keys: Sequence[str],
    load: str,
    compare: Sequence[str],
) -> DataFrame:
    """History of a keyed table from per-load snapshots, in one pass.

    ``snapshots`` holds at most one row per key and ``load`` (the load's
    sortable id). Returns the rows that open a version (first appearance, or
    any ``compare`` column differing from the key's previous snapshot), with
    ``is_current`` true on each key's newest version. Absent keys keep their
    version; a return to an older value opens a new one.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(load)
    prev = [F.lag(c).over(w) for c in compare]
    first = F.lag(F.col(load)).over(w).isNull()
    opened = snapshots.withColumn(
        "_opens", first | ~_all_equal([F.col(c) for c in compare], prev)
    ).where("_opens").drop("_opens")
    last = F.max(F.col(load)).over(Window.partitionBy(*keys))
    return opened.withColumn("is_current", F.col(load) == last)


def group_versions_from_loads(
    rows: DataFrame,
    key: str,
    load: str,
    members: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    """Versions of groups of rows (one group per key and load), in one pass.

    A key's group in a load is the multiset of its ``members`` tuples (row
    order ignored, repeats counted; ``weight`` names a column holding how
    many copies a row stands for, when rows are pre-aggregated). Returns one
    row per (key, load) that opens a version, with ``is_current`` on the
    newest. The comparison never gathers a group in one place: copies are
    counted per (key, load, member tuple), those counts are matched against
    the previous present load's by a join on the member tuple, and only a
    per-(key, load) "differs" flag is aggregated, partially on the map
    side. A key owning a third of all rows is thus spread over many tasks.
    All steps start from the one member-count aggregate, so the input is
    read once.
    """
    members = list(members)
    n = F.sum(weight) if weight else F.count(F.lit(1))
    counts = rows.groupBy(key, load, *members).agg(n.alias("_n"))
    present = counts.groupBy(key, load).agg(F.sum("_n").alias("_rows"))
    w = Window.partitionBy(key).orderBy(load)
    present = present.withColumn("_prev", F.lag(load).over(w)).drop("_rows")
    follows = present.where(F.col("_prev").isNotNull())
    cur = counts.join(follows.select(key, load), [key, load])
    # each load's counts relabelled as the previous group of the next load
    prev = (
        counts.withColumnRenamed(load, "_prev")
        .join(follows, [key, "_prev"])
        .drop("_prev")
    )
    differs = _counts_differ(cur, prev, [key, load], members)
    opened = (
        present.join(differs, [key, load], "left")
        .where(F.col("_prev").isNull() | F.coalesce(F.col("_differs"), F.lit(False)))
        .select(key, load)
    )
    last = F.max(F.col(load)).over(Window.partitionBy(key))
    return opened.withColumn("is_current", F.col(load) == last)


def _member_counts(rows: DataFrame, group: list[str], members: list[str]) -> DataFrame:
    return rows.groupBy(*group, *members).agg(F.count(F.lit(1)).alias("_n"))


def _counts_differ(
    left: DataFrame, right: DataFrame, group: list[str], members: list[str]
) -> DataFrame:
    """Groups whose member multisets differ, from per-member counts (``_n``).

    Both sides have ``group`` + ``members`` + ``_n``; returns ``group`` +
    ``_differs`` for every group present on either side. Members match
    NULL-safely.
    """
    r = right.select(
        *[F.col(g).alias(f"_rg{i}") for i, g in enumerate(group)],
        *[F.col(m).alias(f"_rm{i}") for i, m in enumerate(members)],
        F.col("_n").alias("_rn"),
    )
    cond = F.lit(True)
    for i, g in enumerate(group):
        cond = cond & (F.col(g) == F.col(f"_rg{i}"))
    for i, m in enumerate(members):
        cond = cond & F.col(m).eqNullSafe(F.col(f"_rm{i}"))
    j = left.join(r, cond, "full_outer")
    return (
        j.select(
            *[F.coalesce(F.col(g), F.col(f"_rg{i}")).alias(g) for i, g in enumerate(group)],
            (F.coalesce(F.col("_n"), F.lit(0)) != F.coalesce(F.col("_rn"), F.lit(0))).alias(
                "_d"
            ),
        )
        .groupBy(*group)
        .agg(F.bool_or("_d").alias("_differs"))
    )


def scd2_merge(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    compare: Sequence[str],
    valid_from: str = "valid_from",
    form: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Next state of an SCD2 table after one load.

    ``target`` has the table's columns, the ``compare`` columns,
    ``valid_from`` and ``is_current``; ``batch`` has the same columns except
    ``is_current``, at most one row per key. A new key opens a version; a key
    whose compare columns differ from its current version closes it and opens
    another; unchanged or absent keys are left alone. Batch rows not newer
    than the key's current ``valid_from`` are ignored, so replaying a load is
    a no-op. NULL keys never match.

    ``form`` gives the canonical form in which values are compared. It is
    worked out only for values that differ as they stand. Live and new rows
    meet in one join, so each is read once.
    """
    keys = list(keys)
    columns = [*keys, *[c for c in target.columns if c not in keys]]
    live = target.where("is_current").select(*keys, F.struct(*columns).alias("_old"))
    fresh = batch.withColumn("is_current", F.lit(True)).select(*keys, F.struct(*columns).alias("_new"))
    old, new = ([F.col(f"{side}.{c}") for c in compare] for side in ("_old", "_new"))
    same = F.lit(True)
    for a, b in zip(old, new):
        equal = a.eqNullSafe(b)
        same = same & (equal if form is None else equal | form(a).eqNullSafe(form(b)))
    known = F.col(f"_old.{valid_from}").isNotNull()
    changed = (F.col(f"_new.{valid_from}") > F.col(f"_old.{valid_from}")) & ~same
    opens = F.col("_new").isNotNull() & F.coalesce(~known | changed, F.lit(False))
    kept = F.col("_old").withField("is_current", ~(F.col("_opens") & known))
    rows = (
        live.join(fresh, keys, "full_outer")
        .withColumn("_opens", opens)
        .select(F.explode(F.array(kept, F.when(F.col("_opens"), F.col("_new")))).alias("_row"))
        .where(F.col("_row").isNotNull())
        .select("_row.*")
    )
    return target.where(~F.col("is_current")).select(*columns).unionByName(rows)


def scd2_merge_groups(
    target: DataFrame,
    batch: DataFrame,
    key: str,
    members: Sequence[str],
    valid_from: str = "valid_from",
) -> DataFrame:
    """Next state of a group-versioned table after one load.

    ``batch`` holds all rows of the load, each carrying the group's
    ``valid_from``. A key whose multiset of ``members`` tuples differs from
    its current rows closes all of them and opens the batch rows; equal or
    absent groups change nothing; rows not newer than the current version
    are ignored. Compared by counts per member tuple, never by collecting a
    group.
    """
    members = list(members)
    cur_rows = target.where("is_current")
    cur_from = cur_rows.groupBy(key).agg(F.max(valid_from).alias("_cur_from"))
    b = batch.join(cur_from, key, "left").where(
        F.col("_cur_from").isNull() | (F.col(valid_from) > F.col("_cur_from"))
    ).drop("_cur_from")
    bc = _member_counts(b, [key], members)
    cc = _member_counts(cur_rows.join(b.select(key).distinct(), key, "left_semi"), [key], members)
    changed = _counts_differ(bc, cc, [key], members).where("_differs").select(key)
    opened = (
        b.join(changed, key, "left_semi")
        .select(*batch.columns)
        .withColumn("is_current", F.lit(True))
    )
    closing = changed.withColumn("_closes", F.lit(True))
    kept = (
        target.join(closing, key, "left")
        .withColumn(
            "is_current",
            F.col("is_current") & ~F.coalesce(F.col("_closes"), F.lit(False)),
        )
        .drop("_closes")
    )
    return kept.unionByName(opened.select(*kept.columns))


def append_changes(
    history: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    ts: str,
) -> DataFrame:
    """Rows of ``snapshot`` to append to a change log.

    ``snapshot`` has one row per key. A row is appended when the key has no
    logged row, or when a tracked column differs (NULL equal to NULL) from
    the key's latest logged row. Rows not newer than the key's latest logged
    ``ts`` are skipped, so reprocessing a load appends nothing.
    """
    keys = list(keys)
    latest = history.groupBy(*keys).agg(
        F.max(F.struct(F.col(ts).alias("_t"), *[F.col(c) for c in tracked])).alias("_l")
    )
    j = snapshot.join(latest, keys, "left")
    known = F.col("_l").isNotNull()
    same = _all_equal([F.col(c) for c in tracked], [F.col(f"_l.{c}") for c in tracked])
    newer = ~known | (F.col(ts) > F.col("_l._t"))
    return j.where(newer & ~(known & same)).select(*snapshot.columns)


def validity_intervals(
    history: DataFrame, keys: Sequence[str], valid_from: str = "valid_from"
) -> DataFrame:
    """Adds ``valid_to``: the next version's ``valid_from``, NULL for the newest.

    Intervals are half-open and tile each key's history without gaps.
    """
    w = Window.partitionBy(*keys).orderBy(valid_from)
    return history.withColumn("valid_to", F.lead(valid_from).over(w))


def as_of(
    history_with_intervals: DataFrame,
    ts: Column,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """Versions valid at ``ts``: ``valid_from <= ts < valid_to`` (open end)."""
    return history_with_intervals.where(
        (F.col(valid_from) <= ts) & (F.col(valid_to).isNull() | (F.col(valid_to) > ts))
    )
