"""Carrying the dimensions from load to load.

Built afresh, a dimension forgets members that vanish from the source and
renumbers the others. Here every load starts from the dimension that the
one before committed: known members keep their ids, new ones get the next.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.merge import upsert_members
from ..warehouse import detail as D
from ..warehouse import staging as S
from ..warehouse.model import Warehouse
from .jobs import load_dates
from .store import TableStore


@dataclass(frozen=True)
class Dimension:
    """A dimension table: its natural key, the attribute reports show, and how a load's members are built."""

    name: str
    key: str
    value: str
    members: Callable[[StagedHistory, str], DataFrame]


class StagedHistory:
    """What staging held after each load, reduced to what the dimensions need.

    Each part is parsed once, whatever the number of loads, and written with
    the first and the last day (``_from``, ``_to``) on which it was current.
    """

    def __init__(self, w: Warehouse) -> None:
        documents = dated(w.plan_documents.rows, "id")
        units = w.work("dated_unit_courses", dated(w.unit_courses.rows, "fak_id"))
        self.states = w.work("dated_states", S.course_elements(documents, ["_from", "_to"]).select("_from", "_to", "status").distinct())
        self.editors = w.work("dated_editors", D.editor_elements(units, ["_from", "_to"]).drop("wp_id").distinct())
        self.units = w.work("dated_units", units.select("_from", "_to", "fak_id", "fak_title").distinct())
        self.descriptions = w.work("dated_descriptions", dated_descriptions(w.raw("plan_files"), w.raw("plan_docs")))

    def descriptions_at(self, day: str) -> DataFrame:
        return S.latest_descriptions(current_at(self.descriptions, day))


def dated(versions: DataFrame, key: str) -> DataFrame:
    """Versioned rows with the day they came in (``_from``) and the day the next version did (``_to``)."""
    chain = versions.select(key, "valid_from").distinct()
    following = F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    chain = chain.select(key, "valid_from", F.to_date("valid_from").alias("_from"), F.to_date(following).alias("_to"))
    return versions.join(chain, [key, "valid_from"])


def dated_descriptions(files: DataFrame, raw_docs: DataFrame) -> DataFrame:
    """Description records, from the day on which a plan document first named their plan."""
    named = raw_docs.where(F.col(S.AP).isNotNull() & ~S.J.is_malformed(S.AP)).withColumn("_from", F.to_date("load_ts"))
    named = S.plan_entries(named, ["_from"]).where(F.col("ap_isu_id").isNotNull())
    named = named.groupBy("ap_isu_id").agg(F.min("_from").alias("_from"))
    records, _ = S.description_records(S.pick_files(files, named.select("ap_isu_id")), with_blocks=False)
    return S.plan_file_index(records).join(named, "ap_isu_id").withColumn("_to", F.lit(None).cast("date"))


def current_at(versions: DataFrame, day: str) -> DataFrame:
    at = F.lit(day).cast("date")
    return versions.where((F.col("_from") <= at) & (F.col("_to").isNull() | (F.col("_to") > at)))


DIMENSIONS = (
    Dimension("directions", "direction_code", "direction_name", lambda h, day: D.build_directions(h.descriptions_at(day)).rows.drop("id")),
    Dimension("levels", "level_name", "training_period", lambda h, day: D.build_levels(h.descriptions_at(day)).drop("id")),
    Dimension("editors", "id", "username", lambda h, day: D.build_editors(current_at(h.editors, day)).rows),
    Dimension("states", "state_name", "cop_state", lambda h, day: D.build_states(current_at(h.states, day)).rows.drop("id")),
    Dimension("units", "id", "unit_title", lambda h, day: D.build_units(current_at(h.units, day), h.descriptions_at(day))),
)


def advance_dimension(store: TableStore, dimension: Dimension, members: DataFrame, day: str) -> DataFrame:
    """Commit the state of one dimension after the load of ``day``."""
    members = members.persist()  # read for known and for new members
    try:
        state = upsert_members(store.read(dimension.name), members, dimension.key, F.lit(day).cast("date"))
        return store.save(dimension.name, state, day)
    finally:
        members.unpersist()


def upsert_dimensions(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Carry the five dimensions under ``root`` through every load not applied yet.

    Returns one row per member: the dimension, its natural key as text, its
    id, the attribute that reports show and the day it was first seen.
    """
    store, w = TableStore(spark, root), Warehouse(spark, base)
    history = StagedHistory(w)
    loads = w.raw("plan_docs").select("load_ts").unionByName(w.raw("unit_courses").select("load_ts"))
    days = [str(day) for day in load_dates(loads, "load_ts") if day]

    def catch_up(dimension: Dimension) -> DataFrame:
        last = store.latest(dimension.name)
        for day in days:
            if last is None or day > last["marker"]:
                advance_dimension(store, dimension, dimension.members(history, day), day)
        return _listed(dimension, store.read(dimension.name))

    with ThreadPoolExecutor(len(DIMENSIONS)) as pool:  # dimensions don't wait for one another
        tables = list(pool.map(catch_up, DIMENSIONS))
    out = tables[0]
    for table in tables[1:]:
        out = out.unionByName(table)
    return out


def _listed(dimension: Dimension, table: DataFrame) -> DataFrame:
    return table.select(
        F.lit(dimension.name).alias("dimension"),
        F.col(dimension.key).cast("string").alias("natural_key"),
        F.col("id").cast("bigint").alias("id"),
        F.col(dimension.value).alias("value"),
        "added",
    )
