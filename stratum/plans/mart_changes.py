"""The change feed of the course mart: what every daily load added, changed or removed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..warehouse import detail as D
from ..warehouse import marts as M
from ..warehouse import staging as S
from ..warehouse.model import Warehouse
from .dimensions import current_at, dated, dated_descriptions
from .jobs import load_dates
from .store import TableStore

TABLE = "course_mart_changes"
SCHEMA = (
    "load_day date, wp_id bigint, change string, discipline_code string, wp_title string, "
    "unit_id bigint, unit_title string, wp_status string"
)
COLUMNS = ["discipline_code", "wp_title", "unit_id", "unit_title", "wp_status"]


class CourseHistory:
    """Staging as of any load, reduced to what the course mart reads and parsed once for all loads."""

    def __init__(self, w: Warehouse) -> None:
        documents = dated(w.plan_documents.rows, "id")
        units = w.work("dated_unit_courses", dated(w.unit_courses.rows, "fak_id"))
        self.elements = w.work("dated_elements", S.course_elements(documents, ["_from", "_to", "update_ts"]).drop("title"))
        self.listed = w.work("dated_listed", D.unit_course_objects(units, ["_from", "_to"]).select("_from", "_to", "fak_id", "discipline_code", "wp_title"))
        self.units = w.work("dated_units", units.select("_from", "_to", "fak_id", "fak_title").distinct())
        self.descriptions = w.work("dated_descriptions", dated_descriptions(w.raw("plan_files"), w.raw("plan_docs")))

    def mart_at(self, day: str) -> DataFrame:
        """The course mart after the load of ``day``."""
        elements = current_at(self.elements, day)
        states = D.build_states(elements).rows
        units = D.build_units(current_at(self.units, day), S.latest_descriptions(current_at(self.descriptions, day)))
        return M.mart_courses(D.build_courses(elements, current_at(self.listed, day), states), units, states)


def mart_differences(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Courses that differ between two marts, with their later values (NULL once removed)."""
    after = after.where("wp_id is not null").select("wp_id", F.struct(*COLUMNS).alias("_now"))
    if before is None:
        before = after.where(F.lit(False)).withColumnRenamed("_now", "_then")
    else:
        before = before.select("wp_id", F.struct(*COLUMNS).alias("_then"))
    change = F.when(F.col("_then").isNull(), "added").when(F.col("_now").isNull(), "removed").otherwise("changed")
    both = after.join(before, "wp_id", "full").where(~F.col("_now").eqNullSafe(F.col("_then")))
    return both.select("wp_id", change.alias("change"), *[F.col("_now")[c].alias(c) for c in COLUMNS])


def replayed(changes: DataFrame) -> DataFrame:
    """The mart that results from applying all ``changes`` in load order."""
    last = changes.groupBy("wp_id").agg(F.max(F.struct("load_day", "change", *COLUMNS)).alias("_last"))
    return last.where("_last.change != 'removed'").select("wp_id", *[F.col("_last")[c].alias(c) for c in COLUMNS])


def course_mart_changes(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Append the changes of every load not applied yet to the change table under ``root``.

    The table itself tells what the mart of the last load was, so one commit
    per load is all there is, and repeating a load appends nothing.
    """
    store, w = TableStore(spark, root), Warehouse(spark, base)
    loads = w.raw("plan_docs").select("load_ts").unionByName(w.raw("unit_courses").select("load_ts"))
    last = store.latest(TABLE)
    days = [str(day) for day in load_dates(loads, "load_ts") if day and (last is None or str(day) > last["marker"])]
    history = CourseHistory(w) if days else None
    for day in days:
        changes = store.read(TABLE)
        found = mart_differences(None if changes is None else replayed(changes), history.mart_at(day))
        store.save(TABLE, found.select(F.lit(day).cast("date").alias("load_day"), "*"), day, store.segments(TABLE))
    changes = store.read(TABLE)
    return spark.createDataFrame([], SCHEMA) if changes is None else changes
