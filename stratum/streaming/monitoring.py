"""Streaming monitors: response failures in ten-minute windows, and the
minute-level approved-course trend kept current while documents stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.jobs import PLAN_DOCUMENTS
from ..plans.store import TableStore
from ..sources import responses as R
from ..sources.tables import table_pattern
from ..warehouse import detail as D
from ..warehouse import reports as Rp
from ..warehouse.schemas import RAW_TABLES, RESPONSE_LOGS
from ..warehouse.staging import course_elements
from .loads import LoadStream


def stream_response_failures(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Responses and failures per source and ten-minute window of fetched_at.

    No watermark: a late response still updates its window, so every
    window's counts stay in state (one row per source and window, bounded by
    the calendar, not by the data). Each micro-batch publishes the complete
    result as a new committed table state.
    """
    store = TableStore(spark, f"{root}/tables")
    parts = []
    for name in RESPONSE_LOGS:
        s = spark.readStream.schema(RAW_TABLES[name]).parquet(table_pattern(base, name))
        parts.append(R.classify(s, R.PER_KEY).select(F.lit(name).alias("source"), "fetched_at", "reason"))
    allr = parts[0]
    for p in parts[1:]:
        allr = allr.unionByName(p)
    counts = allr.groupBy("source", F.window("fetched_at", "10 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(F.col("reason") != "ok", 1)).alias("failed"),
    )

    def publish(df: DataFrame, epoch_id: int) -> None:
        out = df.select(
            "source",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "responses",
            "failed",
            F.try_divide(F.col("failed").cast("double"), F.col("responses").cast("double")).alias("failed_share"),
        )
        store.save("response_failures", out, str(epoch_id))

    q = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return store.read("response_failures")


def stream_approved_course_trend(spark: SparkSession, base: str, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Minute-level approved-course trend, recomputed after every applied
    load of the streamed plan documents (unit courses read as a table)."""
    from ..warehouse.staging import stage_unit_courses

    stream = LoadStream(spark, root, PLAN_DOCUMENTS)
    units = stage_unit_courses(spark.read.schema(RAW_TABLES["unit_courses"]).parquet(f"{base}/unit_courses.parquet")).rows
    units = stream.store.save("unit_courses", units, "table")
    trend_store = TableStore(spark, f"{root}/trend")

    def refresh() -> None:
        docs = stream.store.read(PLAN_DOCUMENTS.table).where("is_current")
        cur_units = units.where("is_current")
        elements = course_elements(docs, ["id", "update_ts"])
        states = D.build_states(elements).rows
        courses = D.build_courses(elements, D.unit_course_objects(cur_units), states)
        trend_store.save("approved_course_trend", Rp.approved_course_trend(courses, states, "minute"), "load")

    stream.after_apply.append(refresh)
    stream.run(table_pattern(base, "plan_docs"), "*", files_per_trigger)
    return trend_store.read("approved_course_trend")
