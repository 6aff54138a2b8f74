"""Dashboard reports over the detail layer and marts.

Running totals are never computed with a window over raw rows: rows are
first aggregated per time bucket (or slice), and only those few aggregate
rows are accumulated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import ratio
from ..functions.time import time_bucket
from ..operators.select import asc, desc, first_per_key

VERIFIED = "verified"


def is_verified(on_check: Column) -> Column:
    return F.coalesce(on_check == VERIFIED, F.lit(False))


def workload_ok(qualification: Column, laboriousness: Column) -> Column:
    """True only for bachelor/240 or master/120 (exact text); NULLs are wrong."""
    return F.coalesce(
        ((qualification == "bachelor") & (laboriousness == 240))
        | ((qualification == "master") & (laboriousness == 120)),
        F.lit(False),
    )


def _flag(c: Column) -> Column:
    return F.when(c, 1).otherwise(0)


def verified_plan_share(plans: DataFrame, year: int = 2023) -> DataFrame:
    """Share of plan rows of ``year`` whose status is 'verified'; NULL with no rows."""
    y = plans.where(F.col("year") == year)
    return y.agg(ratio(F.sum(_flag(is_verified(F.col("on_check")))), F.count(F.lit(1))).alias("ratio"))


def wrong_workload_share(plans: DataFrame, year: int = 2023) -> DataFrame:
    """Share of plan rows of ``year`` whose workload is wrong for their qualification."""
    y = plans.where(F.col("year") == year)
    wrong = _flag(~workload_ok(F.col("qualification"), F.col("laboriousness")))
    return y.agg(ratio(F.sum(wrong), F.count(F.lit(1))).alias("ratio"))


def plan_kpis_by_year_level(plans: DataFrame) -> DataFrame:
    """Plan count, verified share and wrong-workload share per (year, qualification)."""
    wrong = _flag(~workload_ok(F.col("qualification"), F.col("laboriousness")))
    return plans.groupBy("year", "qualification").agg(
        F.count(F.lit(1)).alias("plans"),
        ratio(F.sum(_flag(is_verified(F.col("on_check")))), F.count(F.lit(1))).alias("verified_share"),
        ratio(F.sum(wrong), F.count(F.lit(1))).alias("wrong_workload_share"),
    )


def cumulative_share(
    rows: DataFrame, ts: str, hit: Column, grain: str, names: tuple[str, str, str]
) -> DataFrame:
    """Per non-empty time bucket: running row count, running hits, their ratio.

    Rows are counted per bucket first (partial aggregation), then the small
    per-bucket table is accumulated in label order, which is time order.
    """
    total, hits, share = names
    per = (
        rows.withColumn("time_interval", time_bucket(F.col(ts), grain))
        .groupBy("time_interval")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(_flag(hit)).alias("_h"))
    )
    w = Window.orderBy(F.col("time_interval").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        per.select(
            "time_interval",
            F.sum("_n").over(w).cast("bigint").alias(total),
            F.sum("_h").over(w).cast("bigint").alias(hits),
        )
        .withColumn(share, ratio(F.col(hits), F.col(total)))
        .orderBy(F.col("time_interval").asc_nulls_last())
    )


def approved_course_trend(courses: DataFrame, states: DataFrame, grain: str = "day") -> DataFrame:
    """Running number of courses and of approved ones by their latest update."""
    s = states.select(F.col("id").alias("wp_status"), "cop_state")
    j = courses.join(s, "wp_status")
    latest = first_per_key(j, ["wp_id"], [desc("update_ts"), asc("cop_state")])
    return cumulative_share(
        latest, "update_ts", F.col("cop_state") == "AC", grain,
        ("total_count_disc", "count_ac_status", "ac_status_share"),
    )


def is_filled(description: Column) -> Column:
    """A description is filled when not NULL and not ''; a lone space counts."""
    return F.coalesce(description != "", F.lit(False))


def annotation_trend(courses: DataFrame, grain: str = "day") -> DataFrame:
    """Running number of courses and of those with a filled description."""
    c = courses.withColumn("_filled", is_filled(F.col("wp_description")))
    latest = first_per_key(c, ["wp_id"], [desc("update_ts"), desc("_filled"), desc("wp_description")])
    return cumulative_share(
        latest, "update_ts", F.col("_filled"), grain,
        ("total_count_annotations", "count_completed_annotations", "annotation_share"),
    )


def _joined_names(col: str) -> Column:
    names = F.array_sort(F.collect_list(F.col(col)))
    return F.when(F.size(names) > 0, F.array_join(names, ", "))


def plan_approval_report(mart_plans: DataFrame, mart_courses: DataFrame, mart_editors: DataFrame) -> DataFrame:
    """Plans with year, level, course unit, programme unit, approval flag and
    editor names. Course rows are matched on course id = plan id, as the
    dashboard does; grouping on the raw status can give look-alike rows."""
    p = mart_plans.where(F.col("app_isu_id").isNotNull())
    mc = mart_courses.select(
        F.col("wp_id").alias("_wp"), "unit_id", F.col("unit_title").alias("discipline_unit")
    ).distinct()
    units = mart_courses.select("unit_id", F.col("unit_title").alias("edu_program_unit")).distinct()
    ed = mart_editors.select(F.col("wp_id").alias("_ewp"), "editor_name")
    j = (
        p.join(mc, p["app_isu_id"] == mc["_wp"], "left")
        .join(units, "unit_id", "left")
        .join(ed, F.col("_wp") == F.col("_ewp"), "left")
    )
    return (
        j.groupBy("year", "qualification", "app_isu_id", "discipline_unit", "edu_program_unit", "on_check")
        .agg(_joined_names("editor_name").alias("editor_names"))
        .select(
            "year",
            F.col("qualification").alias("education_level"),
            F.col("app_isu_id").alias("edu_program_id"),
            "discipline_unit",
            "edu_program_unit",
            _flag(is_verified(F.col("on_check"))).alias("approved"),
            "editor_names",
        )
        .orderBy(F.col("year").asc_nulls_last())
    )


def plan_workload_report(mart_plans: DataFrame, mart_editors: DataFrame) -> DataFrame:
    """Plans with year, level, workload, a wrong-workload flag and editor names."""
    p = mart_plans.where(F.col("app_isu_id").isNotNull())
    ed = mart_editors.select(F.col("wp_id").alias("_ewp"), "editor_name")
    j = p.join(ed, F.col("app_isu_id") == F.col("_ewp"), "left")
    return (
        j.groupBy("year", "qualification", "app_isu_id", "laboriousness")
        .agg(_joined_names("editor_name").alias("editor_names"))
        .select(
            "year",
            F.col("qualification").alias("education_level"),
            F.col("app_isu_id").alias("edu_program_id"),
            "laboriousness",
            _flag(~workload_ok(F.col("qualification"), F.col("laboriousness"))).alias(
                "incorrect_laboriousness"
            ),
            "editor_names",
        )
        .orderBy(F.col("year").asc_nulls_last())
    )


def unmarked_markup(markup: DataFrame, course_plans: DataFrame, plans: DataFrame, year: int) -> DataFrame:
    """Markup rows with empty prerequisites or outcomes among courses of plans of ``year``."""
    ups = plans.where(F.col("year") == year).select(F.col("app_isu_id").alias("up_id"))
    courses = course_plans.join(ups, "up_id", "left_semi").select(F.col("wp_id").alias("id"))
    empty = (F.col("prerequisites") == "[]") | (F.col("outcomes") == "[]")
    return markup.where(F.coalesce(empty, F.lit(False))).join(courses, "id", "left_semi")


def unmarked_course_count(markup: DataFrame, course_plans: DataFrame, plans: DataFrame, year: int = 2022) -> DataFrame:
    """Distinct discipline codes with empty markup in plans of ``year``."""
    rows = unmarked_markup(markup, course_plans, plans, year)
    return rows.agg(F.count_distinct("discipline_code").cast("bigint").alias("unmarked_count"))


def not_in(left: DataFrame, col: str, right: DataFrame, right_col: str) -> DataFrame:
    """``left WHERE col NOT IN (SELECT right_col FROM right)``, NULL-aware.

    An empty right side keeps everything; a NULL on the right empties the
    result; a NULL on the left is dropped otherwise. The two facts needed
    (row count, any NULL) are one aggregate row; the rest is an anti join.
    """
    stats = right.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(right_col).isNull()).alias("nulls")
    ).first()
    if stats["n"] == 0:
        return left
    if stats["nulls"] > 0:
        return left.where(F.lit(False))
    r = right.select(F.col(right_col).alias("_r")).distinct()
    return left.where(F.col(col).isNotNull()).join(r, F.col(col) == F.col("_r"), "left_anti")


def courses_to_remark(
    markup: DataFrame,
    course_plans: DataFrame,
    plans: DataFrame,
    courses: DataFrame,
    states: DataFrame,
    year: int = 2022,
    status: str = "AC",
) -> DataFrame:
    """Discipline codes whose markup must be redone, leaving out courses in ``status``."""
    rows = unmarked_markup(markup, course_plans, plans, year)
    sid = states.where(F.col("cop_state") == status).select(F.col("id").alias("wp_status"))
    excluded = courses.join(sid, "wp_status", "left_semi").select("wp_id")
    return not_in(rows, "id", excluded, "wp_id").select("discipline_code").distinct()
