"""What courses require and what teaches it, from the prerequisites and outcomes of course markup."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..operators.select import desc, first_per_key
from ..sources import responses as R


def markup_items(markup: DataFrame, column: str, key: str) -> DataFrame:
    """Distinct items of a markup column per ``key``: ``item_id`` and the smallest of its names.

    Elements without an integer id are left out; a value that is no array has none.
    """
    items = markup.select(key, F.explode(J.elements(J.parse(column))).alias("_i"))
    item = F.when(J.is_object(F.col("_i")), F.col("_i"))
    found = items.select(key, J.integer_field(item, "$.id").alias("item_id"), J.text_field(item, "$.name").alias("item_name"))
    return found.where(F.col("item_id").isNotNull() & F.col(key).isNotNull()).groupBy(key, "item_id").agg(F.min("item_name").alias("item_name"))


def earliest_course_stage(markup: DataFrame, land: Callable[[str, DataFrame], DataFrame]) -> DataFrame:
    """The earliest stage at which each course can be taken.

    Courses without prerequisites have stage 1; any other comes one stage
    after the last of its prerequisites is first taught. Each round strikes
    the items that the stage before taught off what courses still wait for,
    and the courses left waiting for nothing form the next stage. It ends
    when no course is added. ``land(name, df)`` writes a round's result and reads
    it back, so the plan never grows with the length of a chain.

    Returns ``id``, ``stage`` and ``missing_items``: how many prerequisites no
    course with a stage teaches. Where that isn't 0, there is no stage.
    """
    courses = markup.select("id").where("id is not null").distinct()
    waiting = land("waiting_1", markup_items(markup, "prerequisites", "id").select("id", "item_id"))
    taught = land("taught", markup_items(markup, "outcomes", "id").select("id", "item_id"))
    ready = land("stage_1", courses.join(waiting, "id", "left_anti"))
    staged, stage = ready.withColumn("stage", F.lit(1)), 1
    while not ready.isEmpty():
        stage += 1
        before = waiting
        new_items = taught.join(ready, "id", "left_semi").select("item_id").distinct()
        waiting = land(f"waiting_{stage}", before.join(new_items, "item_id", "left_anti").select("id", "item_id"))
        ready = land(f"stage_{stage}", before.select("id").distinct().join(waiting, "id", "left_anti"))
        staged = land(f"staged_{stage}", staged.unionByName(ready.withColumn("stage", F.lit(stage))))
    missing = waiting.groupBy("id").agg(F.count("*").alias("missing_items"))
    return courses.join(staged, "id", "left").join(missing, "id", "left").select(
        "id", "stage", F.coalesce("missing_items", F.lit(0)).cast("bigint").alias("missing_items")
    )


def plan_semesters(by_year: DataFrame) -> DataFrame:
    """The earliest semester of every course code in the latest usable response per study plan."""
    usable = by_year.withColumn("doc", J.parse("body")).where((F.col("status") == 200) & J.is_object(F.col("doc")))
    latest = first_per_key(usable.drop("doc"), ["key"], [desc("fetched_at"), desc("body")])
    listed = latest.select("key", F.explode(J.elements(J.parse("body"), "$.work_programs")).alias("_w"))
    course = F.when(J.is_object(F.col("_w")), F.col("_w"))
    courses = listed.select(
        "key",
        J.text_field(course, "$.discipline_code").try_cast("bigint").alias("discipline_code"),
        J.integer_field(course, "$.semester").cast("int").alias("semester"),
    )
    return courses.where("discipline_code is not null and semester is not null").groupBy("key", "discipline_code").agg(
        F.min("semester").alias("semester")
    )


def unmet_prerequisites(by_year: DataFrame, markup: DataFrame) -> DataFrame:
    """Prerequisites that no earlier semester of a study plan teaches.

    What a plan teaches is reduced to the first semester per item before
    courses look their prerequisites up in it, so the courses of a plan are
    never paired with one another.
    """
    courses = plan_semesters(by_year)
    needs = courses.join(markup_items(markup, "prerequisites", "discipline_code"), "discipline_code")
    taught = (
        courses.join(markup_items(markup, "outcomes", "discipline_code").drop("item_name"), "discipline_code")
        .groupBy("key", "item_id").agg(F.min("semester").alias("taught_semester"))
    )
    too_late = F.col("taught_semester").isNull() | (F.col("taught_semester") >= F.col("semester"))
    return needs.join(taught, ["key", "item_id"], "left").where(too_late).select(
        "key", "discipline_code", "semester", "item_id", "item_name", "taught_semester"
    )
