"""Marts: the dashboard-facing tables, rebuilt as a whole on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import concat_names
from ..operators.select import asc, first_per_key

PLAN_COLUMNS = ["app_isu_id", "on_check", "laboriousness", "year", "qualification"]


def mart_plans(plans: DataFrame) -> DataFrame:
    """The five plan columns of the detail layer, one row per detail row."""
    return plans.select(*PLAN_COLUMNS)


def mart_courses(courses: DataFrame, units: DataFrame, states: DataFrame) -> DataFrame:
    """One row per course id with code, title, unit title and status label.

    Among a course's rows the first by (code, title, unit id, unit title,
    status label), NULLs last, is kept; rows with a NULL course id are all kept.
    """
    u = units.select(F.col("id").alias("unit_id"), "unit_title")
    s = states.select(F.col("id").alias("_sid"), F.col("state_name").alias("_label"))
    rows = (
        courses.join(u, "unit_id", "left")
        .join(s, F.col("wp_status") == F.col("_sid"), "left")
        .select(
            "wp_id", "discipline_code", "wp_title", "unit_id", "unit_title",
            F.col("_label").alias("wp_status"),
        )
    )
    keyed = first_per_key(
        rows.where(F.col("wp_id").isNotNull()),
        ["wp_id"],
        [asc("discipline_code"), asc("wp_title"), asc("unit_id"), asc("unit_title"), asc("wp_status")],
    )
    return keyed.unionByName(rows.where(F.col("wp_id").isNull()))


def mart_course_editors(bridge: DataFrame, editors: DataFrame) -> DataFrame:
    """Each course-editor pair once, with the editor's full name (a missing
    editor or two NULL names give a single space)."""
    e = editors.select(F.col("id").alias("editor_id"), "first_name", "last_name")
    named = bridge.join(e, "editor_id", "left").select(
        "wp_id", "editor_id", concat_names(F.col("first_name"), F.col("last_name")).alias("editor_name")
    )
    both = F.col("wp_id").isNotNull() & F.col("editor_id").isNotNull()
    keyed = first_per_key(named.where(both), ["wp_id", "editor_id"], [asc("editor_name")])
    return keyed.unionByName(named.where(~both))
