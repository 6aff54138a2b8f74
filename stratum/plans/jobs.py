"""Warehouse jobs: the loads, in dependency order, with committed states.

Each versioned staging table is advanced one load at a time (oldest first)
from its last committed state; each new state is written to a fresh folder
and committed with the load it covers. A job stopped at any point, or an
executor lost mid-write, leaves at most an uncommitted folder, so a rerun
resumes after the last committed load and never applies a load twice.
The list of load dates is the only thing gathered on the driver (one date
per day of loads).
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder
from ..warehouse import detail as D
from ..warehouse import staging as S
from ..warehouse.catalogue import as_records, read_csv, write_csv
from ..warehouse.model import Warehouse
from ..warehouse.schemas import RAW_TABLES, RESPONSE_LOGS, raw
from .quarantine import replace_set_aside, set_aside
from .store import TableStore


def load_dates(df: DataFrame, ts: str) -> list:
    """Distinct load dates of ``df`` in order."""
    return [r[0] for r in df.select(F.to_date(ts).alias("d")).distinct().orderBy("d").collect()]


@dataclass
class VersionedLoad:
    """How one staging table is advanced by a load."""

    table: str
    source: str
    ts: str
    merge: Callable[[DataFrame | None, DataFrame], DataFrame]
    append: bool = False
    # for append-only tables: reduces the log to the rows a new load is
    # compared with, kept as a side table so a load need not read the log
    latest: Callable[[DataFrame], DataFrame] | None = None
    # the rows of a load that can't be used, with a reason
    rejects: Callable[[DataFrame], DataFrame] | None = None
    # parses a load's rows once, for both ``rejects`` and ``merge``
    check: Callable[[DataFrame], DataFrame] | None = None


PLAN_DOCUMENTS = VersionedLoad(
    "plan_documents", "plan_docs", "load_ts", S.merge_plan_documents, rejects=S.plan_doc_rejects, check=S.plan_doc_checked
)
PRACTICES = VersionedLoad(
    "practices", "practices", "load_ts", S.merge_practices, rejects=lambda rows: S.practice_snapshots(rows)[1]
)
UNIT_COURSES = VersionedLoad(
    "unit_courses", "unit_courses", "load_ts", S.merge_unit_courses, rejects=S.unit_course_rejects, check=S.unit_course_checked
)
ONLINE_COURSES = VersionedLoad(
    "online_courses", "online_course_pages", "fetched_at", S.merge_online_courses, rejects=lambda rows: S.listing_records(rows)[1]
)
COURSE_CHANGES = VersionedLoad(
    "course_changes", "plan_docs", "load_ts", S.course_changes_to_append, append=True,
    latest=S.latest_logged_changes,
)

API_LOADS = (PLAN_DOCUMENTS, PRACTICES, UNIT_COURSES, ONLINE_COURSES)


class StopAfter(Exception):
    """Raised to stop a job after a number of committed loads."""


def _tasks(spark: SparkSession) -> int:
    """Tasks for one load: its rows may all lie in one file, and a cached
    result keeps every shuffle partition, however small."""
    return spark.sparkContext.defaultParallelism


def apply_loads(
    spark: SparkSession,
    store: TableStore,
    load: VersionedLoad,
    source: DataFrame,
    stop_after: int | None = None,
    on_load: Callable[[str, DataFrame], None] | None = None,
) -> list[str]:
    """Apply every load of ``source`` newer than the table's last committed
    load, oldest first; returns the loads applied in this call.

    ``source`` holds all records received so far. Where a load that was
    applied has more records by now, the table returns to its state before
    that load and goes on from there, so late records count as if they had
    come in time. What a load can't use is set aside first (see
    ``plans.quarantine``). ``on_load(day, rows)`` runs before each load is committed
    and again if the load is repeated."""
    sizes = source.groupBy(F.to_date(load.ts).alias("d")).count().orderBy("d").collect()  # one row a day
    sizes = {str(r["d"]): r["count"] for r in sizes if r["d"] is not None}
    last = store.latest(load.table)
    done = None if last is None else last["marker"]
    if done is not None:
        before = store.applied_rows(load.table)
        late = [d for d, rows in sizes.items() if d <= done and rows > before.get(d, 0 if before else rows)]
        if late:
            if load.latest is not None:
                store.rewind(f"{load.table}_latest", late[0])
            store.rewind(load.table, late[0])
            last = store.latest(load.table)
            done = None if last is None else last["marker"]
    applied = []
    for d, rows in sizes.items():
        if done is not None and d <= done:
            continue
        batch = source.where(F.to_date(load.ts) == F.lit(d).cast("date")).repartition(_tasks(spark))
        batch = (batch if load.check is None else load.check(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if on_load is not None:
                on_load(d, batch.select(*source.columns))
            if load.rejects is not None:
                set_aside(store, load.table, load.rejects(batch), d)
            if load.append:
                _append(store, load, batch, d, rows)
            else:
                _advance(store, load, batch, d, rows)
        finally:
            batch.unpersist()
        applied.append(d)
        if stop_after is not None and len(applied) >= stop_after:
            raise StopAfter(load.table)
    return applied


def _append(store: TableStore, load: VersionedLoad, batch: DataFrame, marker: str, rows: int) -> None:
    """Commit one load's new rows of an append-only table as a new segment.

    With ``load.latest``, the rows a load is compared with are kept in a side
    table committed after the log with the same marker; when the markers
    differ (a stop between the two commits) the whole log is read instead.
    """
    log = store.latest(load.table)
    side = f"{load.table}_latest"
    known = store.read(load.table)
    if load.latest is not None and log is not None:
        s = store.latest(side)
        if s is not None and s["marker"] == log["marker"]:
            known = store.read(side)
    new_rows = load.merge(known, batch).coalesce(_tasks(store.spark)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store.save(load.table, new_rows, marker, store.segments(load.table), rows)
        if load.latest is not None:
            logged = new_rows if known is None else known.unionByName(new_rows)
            store.save(side, load.latest(logged), marker)
    finally:
        new_rows.unpersist()


def _advance(store: TableStore, load: VersionedLoad, batch: DataFrame, marker: str, rows: int) -> None:
    """Commit the next state of a versioned table after one load.

    Only the newest segment (which holds every live row) goes through the
    merge; rows it closes are written to a new append-only segment and the
    live rows to a fresh newest segment. Earlier closed segments are carried
    over untouched, so the work per load follows the live table, not the
    history.
    """
    last = store.latest(load.table)
    head = store.read_head(load.table)
    state = load.merge(head, batch)
    if last is None:
        store.save(load.table, state, marker, rows=rows)
        return
    state = state.coalesce(_tasks(store.spark)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        closed = store.write_data(load.table, state.where(~F.col("is_current")))
        live = store.write_data(load.table, state.where(F.col("is_current")))
    finally:
        state.unpersist()
    store.commit(load.table, live, marker, [*(last["parts"] or []), closed], rows)


def run_versioned_load(
    spark: SparkSession, base: str, root: str, load: VersionedLoad, stop_after: int | None = None
) -> DataFrame:
    """Bring one versioned staging table up to date under ``root``."""
    store = TableStore(spark, root)
    apply_loads(spark, store, load, raw(spark, base, load.source), stop_after)
    return store.read(load.table)


def summary(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per written table: name and row count (counted by Spark)."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table"), "rows") for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def api_staging_run(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Daily API staging: plan documents, internships, unit courses and
    online courses, each advanced load by load from its listing."""
    store = TableStore(spark, root)
    for load in API_LOADS:
        apply_loads(spark, store, load, raw(spark, base, load.source))
    return summary(spark, {l.table: store.read(l.table) for l in API_LOADS})


WHOLE_STAGED = ("plan_details", "plan_descriptions", "markup", "course_details", "courses_by_year", "plan_blocks")
DETAIL_TABLES = (
    "directions", "levels", "editors", "states", "units",
    "plans", "courses", "course_editors", "course_plans", "markup_detail", "online_course_topics",
)
REPORTING_TABLES = ("directions", "editors", "states", "markup_detail")  # they report the rows they reject
MART_SOURCES = ("editors", "states", "units", "plans", "courses", "course_editors")
MART_TABLES = ("mart_plans", "mart_courses", "mart_course_editors")


def _rows(w: Warehouse, name: str) -> DataFrame:
    t = getattr(w, name)
    return t if isinstance(t, DataFrame) else t.rows


def _refresh(w: Warehouse, tables: TableStore, names: tuple[str, ...]) -> dict[str, DataFrame]:
    """Build ``names`` in order and commit each as the new state of its table."""
    run, done = uuid.uuid4().hex, {}
    for name in names:
        table = getattr(w, name)
        if isinstance(table, D.Built):
            replace_set_aside(tables, name, table.violations, run)
        done[name] = tables.save(name, _rows(w, name), run)
        _use_committed(w, name, done[name])
    return done


def refresh_detail_layer(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Rebuild every detail table from staging, dimensions first; each run
    replaces the tables that ``store`` holds."""
    tables = TableStore(spark, store or run_folder(spark, "detail_layer"))
    return summary(spark, _refresh(Warehouse(spark, base), tables, DETAIL_TABLES))


def refresh_marts(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Rebuild the three marts from the detail layer in ``store``; detail
    tables that it doesn't hold yet are built first."""
    tables, w = TableStore(spark, store or run_folder(spark, "marts")), Warehouse(spark, base)
    for name in DETAIL_TABLES:
        held = tables.read(name)
        if held is None and name in MART_SOURCES:
            _refresh(w, tables, (name,))
        elif held is not None:
            w.__dict__[name] = D.Built(held, held.limit(0)) if name in REPORTING_TABLES else held
    return summary(spark, _refresh(w, tables, MART_TABLES))


def export_marts(w: Warehouse, root: str) -> DataFrame:
    """Export the three marts of ``w`` as CSV files; returns every row as read from them.

    Each mart gets a new folder under ``root``; its commit record then names
    it as the export to use, in place of the earlier one.
    """
    store, records = TableStore(w.spark, root), []
    for name in MART_TABLES:
        mart, path = getattr(w, name), f"{store.root}/{name}/{uuid.uuid4().hex}"
        write_csv(mart, path)
        store.commit(name, path, None)
        records.append(as_records(read_csv(mart, path), name))
    return reduce(DataFrame.unionByName, records)


def restart_plan_document_load(spark: SparkSession, base: str, root: str, stop_after: int = 3) -> DataFrame:
    """Run the versioned plan-document load, stop it after ``stop_after``
    committed loads with the next load's state half written (uncommitted),
    then restart it; the restarted job resumes from the last committed load
    and the result equals a run over all loads."""
    store = TableStore(spark, root)
    source = raw(spark, base, PLAN_DOCUMENTS.source)
    try:
        apply_loads(spark, store, PLAN_DOCUMENTS, source, stop_after)
    except StopAfter:
        # the next load's new state reaches storage but its commit never does
        dates = load_dates(source, PLAN_DOCUMENTS.ts)
        if len(dates) > stop_after:
            nxt = source.where(F.to_date(PLAN_DOCUMENTS.ts) == F.lit(dates[stop_after]))
            store.write_data(PLAN_DOCUMENTS.table, S.merge_plan_documents(store.read(PLAN_DOCUMENTS.table), nxt))
    apply_loads(spark, store, PLAN_DOCUMENTS, source)
    return store.read(PLAN_DOCUMENTS.table)


def _use_committed(w: Warehouse, name: str, df: DataFrame) -> None:
    """Make later tables of ``w`` read the committed copy of ``name``."""
    t = getattr(w, name)
    w.__dict__[name] = df if isinstance(t, DataFrame) else type(t)(df, t.violations)


def _step(store: TableStore, name: str, marker: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Write and commit ``build()`` unless this run already committed it."""
    last = store.latest(name)
    if last is not None and last["marker"] == marker:
        return store.read(name)
    return store.save(name, build(), marker)


def _together(tasks: dict[str, Callable]) -> dict:
    """Run tasks that don't need each other at the same time, so that small
    Spark jobs share the cluster. All end before a failure is raised."""
    with ThreadPoolExecutor(max(1, len(tasks))) as pool:
        started = {name: pool.submit(task) for name, task in tasks.items()}
    return {name: task.result() for name, task in started.items()}


def input_marker(spark: SparkSession, base: str, min_id: int) -> str:
    """A digest of the size and newest time of every raw table, and of the settings."""
    times = {"plan_files": "modified_at", "online_course_pages": "fetched_at", **dict.fromkeys(RESPONSE_LOGS, "fetched_at")}
    found = [f"min_id:{min_id}"]
    for name in sorted(RAW_TABLES):
        rows, newest = raw(spark, base, name).agg(F.count(F.lit(1)), F.max(times.get(name, "load_ts")).cast("string")).first()
        found.append(f"{name}:{rows}:{newest}")
    return hashlib.sha256("|".join(found).encode()).hexdigest()


def daily_warehouse_refresh(
    spark: SparkSession, base: str, root: str, min_id: int = 7290, stop_before: str | None = None
) -> DataFrame:
    """The whole daily flow: staging loads, detail layer, marts, reports.

    Every step commits its table with the run's marker (what the raw tables
    hold), so after a failure a rerun skips committed steps and redoes only
    the rest, while new input of any kind refreshes them all. Tables that
    don't need each other are built at the same time. ``stop_before`` stops
    the run before the named step (for drills of that recovery).
    """
    from ..warehouse import reports as Rp

    store = TableStore(spark, root)
    marker = input_marker(spark, base, min_id)
    loads = (*API_LOADS, COURSE_CHANGES)
    _together({l.table: lambda l=l: apply_loads(spark, store, l, raw(spark, base, l.source)) for l in loads})
    done: dict[str, DataFrame] = {l.table: store.read(l.table) for l in loads}

    def build_all(builds: dict[str, Callable[[], DataFrame]]) -> None:
        names = list(builds)
        if stop_before in builds:
            names = names[: names.index(stop_before)]
        done.update(_together({n: lambda n=n: _step(store, n, marker, builds[n]) for n in names}))
        if stop_before in builds:
            raise StopAfter(stop_before)

    w0 = Warehouse(spark, base, min_id=min_id, store=None)

    def staged_rows(name: str) -> DataFrame:
        table = getattr(w0, name)
        replace_set_aside(store, name, table.quarantine, marker)
        return table.rows

    whole = {
        "evaluation_tools": lambda: w0.evaluation_tools,
        **{name: lambda n=name: staged_rows(n) for name in WHOLE_STAGED},
    }
    build_all(whole)

    # parsed courses and editors are written once, for all tables built from them
    w = Warehouse(spark, base, min_id=min_id, store=f"{store.root}/work/{uuid.uuid4().hex}", given=done)
    second = ("courses", "course_editors")  # they read what the first tables have written
    first = tuple(n for n in DETAIL_TABLES if n not in second)
    for names in (first, second, MART_TABLES):
        build_all({n: lambda n=n: _rows(w, n) for n in names})
        for name in names:
            w.__dict__[name] = D.Built(done[name], done[name].limit(0)) if name in REPORTING_TABLES else done[name]
    reports = {
        "verified_plan_share": lambda: Rp.verified_plan_share(done["plans"]),
        "wrong_workload_share": lambda: Rp.wrong_workload_share(done["plans"]),
        "plan_kpis_by_year_level": lambda: Rp.plan_kpis_by_year_level(done["plans"]),
        "approved_course_trend": lambda: Rp.approved_course_trend(done["courses"], done["states"]),
        "annotation_trend": lambda: Rp.annotation_trend(done["courses"]),
        "plan_approval_report": lambda: Rp.plan_approval_report(
            done["mart_plans"], done["mart_courses"], done["mart_course_editors"]
        ),
        "plan_workload_report": lambda: Rp.plan_workload_report(done["mart_plans"], done["mart_course_editors"]),
        "unmarked_course_count": lambda: Rp.unmarked_course_count(
            done["markup_detail"], done["course_plans"], done["plans"]
        ),
    }
    build_all(reports)
    order = (*(l.table for l in loads), *whole, *DETAIL_TABLES, *MART_TABLES, *reports)
    return summary(spark, {name: done[name] for name in order})
