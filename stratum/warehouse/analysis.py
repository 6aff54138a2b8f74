"""Monitoring and analysis queries over the warehouse: coverage, data
quality, source health, history and rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.text import ratio
from ..operators.history import validity_intervals as _intervals
from ..operators.select import asc, desc, first_per_key
from ..sources import responses as R
from .detail import APPROVED_LABEL, EDITOR_LIMITS, unit_course_objects
from .reports import is_filled
from .staging import (
    AP,
    WP,
    classify_course_details,
    course_change_snapshots,
    course_elements,
    listing_records,
    pick_files,
    plan_doc_records,
    plan_entries,
    plan_file_index,
    requested_plan_ids,
    stage_markup,
)


def _count_distinct_if(cond: Column, col: str) -> Column:
    return F.count_distinct(F.when(cond, F.col(col)))


def latest_descriptions(courses: DataFrame, prefer_longest: bool = False) -> DataFrame:
    """Per course id, the description of its latest row (ties toward a filled,
    or the longest, description)."""
    c = courses.withColumn("_filled", is_filled(F.col("wp_description"))).withColumn(
        "_len", F.coalesce(F.char_length("wp_description"), F.lit(0))
    )
    tie = desc("_len") if prefer_longest else desc("_filled")
    return first_per_key(
        c.select("wp_id", "update_ts", "wp_description", "_filled", "_len"),
        ["wp_id"],
        [desc("update_ts"), tie],
    )


def unit_course_summary(mart_courses: DataFrame, courses: DataFrame, course_editors: DataFrame) -> DataFrame:
    """Per unit: courses, approved, described and distinct editors."""
    filled = latest_descriptions(courses).select("wp_id", F.col("_filled").alias("_described"))
    eds = course_editors.where(F.col("editor_id").isNotNull()).select("wp_id", "editor_id").distinct()
    base = mart_courses.select("unit_id", "unit_title", "wp_id", "wp_status")
    per_course = base.join(filled, "wp_id", "left")
    counts = per_course.groupBy("unit_id", "unit_title").agg(
        F.count_distinct("wp_id").alias("courses"),
        _count_distinct_if(F.col("wp_status") == APPROVED_LABEL, "wp_id").alias("approved"),
        _count_distinct_if(F.coalesce(F.col("_described"), F.lit(False)), "wp_id").alias("described"),
    )
    editors = (
        base.where(F.col("wp_id").isNotNull())
        .select("unit_id", "unit_title", "wp_id")
        .distinct()
        .join(eds, "wp_id")
        .groupBy("unit_id", "unit_title")
        .agg(F.count_distinct("editor_id").alias("editors"))
    )
    keys = [
        F.col("c.unit_id").eqNullSafe(F.col("e.unit_id")),
        F.col("c.unit_title").eqNullSafe(F.col("e.unit_title")),
    ]
    return counts.alias("c").join(editors.alias("e"), keys[0] & keys[1], "left").select(
        "c.unit_id", "c.unit_title", "courses", "approved", "described",
        F.coalesce(F.col("editors"), F.lit(0)).cast("bigint").alias("editors"),
    )


def editor_course_load(mart_editors: DataFrame, mart_courses: DataFrame) -> DataFrame:
    """Per editor: courses edited, their units, and the approved share."""
    pairs = mart_editors.where(F.col("editor_id").isNotNull())
    mc = mart_courses.where(F.col("wp_id").isNotNull()).select("wp_id", "unit_id", "wp_status")
    j = pairs.join(mc, "wp_id", "left")
    return j.groupBy("editor_id").agg(
        F.min("editor_name").alias("editor_name"),
        F.count_distinct("wp_id").alias("courses"),
        F.count_distinct("unit_id").alias("units"),
        ratio(
            _count_distinct_if(F.col("wp_status") == APPROVED_LABEL, "wp_id"),
            F.count_distinct("wp_id"),
        ).alias("approved_share"),
    )


def plan_course_summary(course_plans: DataFrame, mart_courses: DataFrame) -> DataFrame:
    """Per external plan: courses via the bridge, approved share and coded share."""
    mc = mart_courses.where(F.col("wp_id").isNotNull()).select("wp_id", "unit_id", "wp_status")
    j = course_plans.where(F.col("up_id").isNotNull()).join(mc, "wp_id", "left")
    n = F.count_distinct("wp_id")
    return j.groupBy("up_id").agg(
        n.alias("courses"),
        ratio(_count_distinct_if(F.col("wp_status") == APPROVED_LABEL, "wp_id"), n).alias("approved_share"),
        ratio(_count_distinct_if(F.col("unit_id").isNotNull(), "wp_id"), n).alias("coded_share"),
    )


def orphan_course_codes(courses: DataFrame, elements: DataFrame, unit_objects: DataFrame) -> DataFrame:
    """Course variants whose code matches no current unit listing, with the
    number of current documents carrying them."""
    listed = unit_objects.select("discipline_code").distinct()
    orphans = (
        courses.select("wp_id", "discipline_code").distinct()
        .join(listed, "discipline_code", "left_anti")
    )
    el = elements.select(
        F.col("id").alias("_doc"), F.col("wp_id").alias("_w"), F.col("discipline_code").alias("_c")
    )
    cond = F.col("wp_id").eqNullSafe(F.col("_w")) & F.col("discipline_code").eqNullSafe(F.col("_c"))
    return (
        orphans.join(el, cond, "left")
        .groupBy("wp_id", "discipline_code")
        .agg(F.count_distinct("_doc").alias("plans"))
    )


def multi_unit_courses(raw_units: DataFrame) -> DataFrame:
    """Courses listed more than once, or under several units, in the latest load."""
    last = raw_units.agg(F.max(F.to_date("load_ts")).alias("_d"))
    rows = raw_units.join(last, F.to_date("load_ts") == F.col("_d"))
    objs = unit_course_objects(rows).where(F.col("wp_id").isNotNull())
    return (
        objs.groupBy(F.col("wp_id").alias("course_id"))
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count_distinct("fak_id").alias("units"),
            F.array_sort(F.collect_set("fak_id")).alias("unit_ids"),
        )
        .where(F.col("listings") > 1)
    )


def _tag(df: DataFrame, source: str, key: str = "key") -> DataFrame:
    return df.select(
        F.lit(source).alias("source"),
        F.col(key).cast("bigint").alias("key"),
        "fetched_at",
        "status",
        "reason",
    )


def classified_responses(read) -> DataFrame:
    """All landed responses of the four per-key logs and the listing pages,
    with ``source`` (table name) and ``reason`` ('ok' when usable)."""
    parts = [
        _tag(R.classify(read(n), R.PER_KEY), n)
        for n in ("plan_detail_responses", "course_detail_responses", "markup_responses", "by_year_responses")
    ]
    parts.append(_tag(R.classify(read("online_course_pages"), R.PAGE), "online_course_pages", "page"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def response_quarantine(read) -> DataFrame:
    """Every unusable response with its first failing reason."""
    return classified_responses(read).where(F.col("reason") != "ok")


def api_failure_rates(read) -> DataFrame:
    """Per source and day: responses by reason and their share of the day."""
    c = classified_responses(read).withColumn("day", F.to_date("fetched_at"))
    per = c.groupBy("source", "day", "reason").agg(F.count(F.lit(1)).alias("responses"))
    day_total = F.sum("responses").over(Window.partitionBy("source", "day"))
    return per.withColumn("share", ratio(F.col("responses"), day_total))


def good_listing_pages(pages: DataFrame) -> DataFrame:
    """Usable pages: status 200, a JSON object with integer count and array results."""
    c = R.classify(pages, R.PAGE, need_count=True)
    return R.usable(c).withColumn("count", J.integer_field(F.col("doc"), "$.count"))


def expected_pages(good: DataFrame) -> DataFrame:
    """Per run: the number of pages its count promises, from its lowest good page."""
    first = first_per_key(good.select("run_id", "page", "count"), ["run_id"], [asc("page")])
    return first.select("run_id", F.ceil(F.col("count") / 10).cast("int").alias("pages"))


def missing_listing_pages(pages: DataFrame) -> DataFrame:
    """Per run, expected page numbers with no good page (page NULL when a
    run has no good page at all)."""
    good = good_listing_pages(pages)
    exp = expected_pages(good)
    wanted = exp.where(F.col("pages") > 0).select(
        "run_id", F.explode(F.sequence(F.lit(1), F.col("pages"))).alias("page")
    )
    have = good.select("run_id", "page").distinct()
    missing = wanted.join(have, ["run_id", "page"], "left_anti")
    runs = pages.select("run_id").distinct()
    blind = runs.join(exp, "run_id", "left_anti").select("run_id", F.lit(None).cast("int").alias("page"))
    return missing.unionByName(blind)


def read_paged_listing(pages: DataFrame) -> DataFrame:
    """One row per listed record of good pages within the promised page range."""
    good = good_listing_pages(pages)
    exp = expected_pages(good)
    g = good.join(exp, "run_id").where(F.col("page") <= F.col("pages"))
    recs = g.select(
        "run_id", "page", "fetched_at",
        F.posexplode(J.elements(J.field(F.col("doc"), "$.results"))).alias("_p", "_r"),
    )
    return recs.select(
        "run_id", "page", "fetched_at",
        (F.col("_p") + 1).cast("int").alias("position"),
        J.typed_field(F.col("_r"), "$.id", "bigint").alias("record_id"),
        F.to_json("_r").alias("record"),
    ).distinct()


def markup_coverage_by_unit(unit_objects: DataFrame, markup_detail: DataFrame) -> DataFrame:
    """Per unit: courses with complete, incomplete or missing markup."""
    pairs = unit_objects.select("fak_id", "wp_id").distinct()
    m = markup_detail.select(
        F.col("id").alias("wp_id"),
        F.coalesce((F.col("prerequisites_cnt") > 0) & (F.col("outcomes_cnt") > 0), F.lit(False)).alias("_complete"),
    ).groupBy("wp_id").agg(F.bool_or("_complete").alias("_complete"))
    j = pairs.join(m, "wp_id", "left")
    one = F.lit(1)
    return j.groupBy("fak_id").agg(
        F.count(one).alias("courses"),
        F.count(F.when(F.col("_complete"), one)).alias("complete"),
        F.count(F.when(~F.col("_complete"), one)).alias("incomplete"),
        F.count(F.when(F.col("_complete").isNull(), one)).alias("missing"),
    ).withColumn("complete_share", ratio(F.col("complete"), F.col("courses")))


def assessment_issues(tools: DataFrame, course_details: DataFrame) -> DataFrame:
    """One row per assessment and failed check."""
    known = course_details.select(F.col("id").alias("_cid")).distinct()
    t = tools.join(known, F.col("wp_id") == F.col("_cid"), "left")
    checks = {
        "min_above_max": F.col("min").isNotNull() & F.col("max").isNotNull() & (F.col("min") > F.col("max")),
        "missing_bound": F.col("min").isNull() | F.col("max").isNull(),
        "unknown_course": F.col("_cid").isNull(),
        "no_semester": F.col("semester").isNull(),
    }
    issues = F.filter(
        F.array(*[F.when(c, F.lit(name)) for name, c in checks.items()]), lambda x: x.isNotNull()
    )
    return t.select("id", F.explode(issues).alias("issue"), "wp_id")


def approval_lead_time(changes: DataFrame, mart_courses: DataFrame) -> DataFrame:
    """Per unit: courses gone from first review to a later approval, and the
    average and maximum seconds it took."""
    ex = changes.where(F.col("status") == "EX").groupBy("id").agg(F.min("update_ts").alias("_ex"))
    ac = (
        changes.where(F.col("status") == "AC").join(ex, "id")
        .where(F.col("update_ts") > F.col("_ex"))
        .groupBy("id", "_ex").agg(F.min("update_ts").alias("_ac"))
    )
    secs = (F.timestamp_diff("MICROSECOND", F.col("_ex"), F.col("_ac")) / F.lit(1_000_000.0))
    units = mart_courses.where(F.col("wp_id").isNotNull()).select(F.col("wp_id").alias("id"), "unit_id")
    return (
        ac.withColumn("_s", secs).join(units, "id", "left")
        .groupBy("unit_id")
        .agg(
            F.count(F.lit(1)).alias("courses"),
            F.avg("_s").alias("avg_seconds"),
            F.max("_s").cast("double").alias("max_seconds"),
        )
    )


def validity_intervals(plan_documents: DataFrame) -> DataFrame:
    """Every plan-document version with its end time."""
    return _intervals(plan_documents, ["id"]).select("id", "valid_from", "valid_to", "is_current")


def plan_documents_as_of(plan_documents: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Plan documents as the staging table knew them at ``as_of`` (default:
    the latest version start, which gives the current rows)."""
    v = _intervals(plan_documents, ["id"])
    if as_of is None:
        top = plan_documents.agg(F.max("valid_from").alias("_t"))
        v = v.join(top, F.col("valid_from") <= F.col("_t"))
        ts = F.col("_t")
    else:
        ts = as_of
    return v.where(
        (F.col("valid_from") <= ts) & (F.col("valid_to").isNull() | (F.col("valid_to") > ts))
    ).select("id", AP, WP, "valid_from")


SNAPSHOT_COLUMNS = ["id", "discipline_code", "title", "description", "status"]


def course_snapshot_diff(raw_docs: DataFrame, day_a=None, day_b=None) -> DataFrame:
    """Course states of two loads tagged left_only, right_only or both
    (default: the first and the last load)."""
    snaps = course_change_snapshots(raw_docs)
    if day_a is None or day_b is None:
        lo, hi = snaps.agg(F.min("load"), F.max("load")).first()
        day_a = day_a or lo
        day_b = day_b or hi
    a = snaps.where(F.col("load") == F.lit(day_a)).select(*SNAPSHOT_COLUMNS)
    b = snaps.where(F.col("load") == F.lit(day_b)).select(
        *[F.col(c).alias(f"_b_{c}") for c in SNAPSHOT_COLUMNS]
    )
    cond = F.lit(True)
    for c in SNAPSHOT_COLUMNS:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_b_{c}"))
    a = a.withColumn("_in_a", F.lit(True))
    b = b.withColumn("_in_b", F.lit(True))
    j = a.join(b, cond, "full_outer")
    side = (
        F.when(F.col("_in_a") & F.col("_in_b"), "both")
        .when(F.col("_in_a").isNotNull(), "left_only")
        .otherwise("right_only")
    )
    return j.select(
        *[F.coalesce(F.col(c), F.col(f"_b_{c}")).alias(c) for c in SNAPSHOT_COLUMNS],
        side.alias("side"),
    )


def markup_codes_to_fetch(elements: DataFrame, markup_responses: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Discipline codes in current plan documents above the highest code
    already loaded into markup (all loaded responses when ``as_of`` is None)."""
    resp = markup_responses if as_of is None else markup_responses.where(F.col("fetched_at") < as_of)
    top = stage_markup(resp).rows.agg(F.max("discipline_code").alias("_top"))
    code = F.col("discipline_code")
    cands = (
        elements
        .where(code.rlike(r"^[+-]?[0-9]+$"))
        .select(code.try_cast("bigint").alias("discipline_code"))
        .where(F.col("discipline_code").isNotNull())
        .distinct()
    )
    return cands.join(top, F.col("_top").isNull() | (F.col("discipline_code") > F.col("_top"))).select(
        "discipline_code"
    )


def latest_course_state(changes: DataFrame) -> DataFrame:
    """The newest logged state of every course."""
    return first_per_key(changes, ["id"], [desc("update_ts")])


def good_plan_entries(responses: DataFrame) -> DataFrame:
    """Plan entries of usable plan-detail responses, with the fetch date."""
    good = R.usable(R.classify(responses, R.OBJECT))
    ex = good.select(
        F.to_date("fetched_at").alias("day"),
        F.explode(J.elements(J.field(F.col("doc"), "$.academic_plan_in_field_of_study"))).alias("_e"),
    )
    e = F.col("_e")
    return ex.select(
        "day",
        J.typed_field(e, "$.ap_isu_id", "bigint").alias("ap_isu_id"),
        J.typed_field(e, "$.year", "int").alias("year"),
        J.text_field(e, "$.qualification").alias("qualification"),
    )


def new_plan_entries(responses: DataFrame, day=None) -> DataFrame:
    """Entries of ``day`` (default: the latest day with usable responses)
    with no entry of equal plan id and year on the previous such day."""
    good_days = R.usable(R.classify(responses, R.OBJECT)).select(F.to_date("fetched_at").alias("day")).distinct()
    if day is None:
        day = good_days.agg(F.max("day")).first()[0]
    prev = good_days.where(F.col("day") < F.lit(day)).agg(F.max("day")).first()[0]
    entries = good_plan_entries(responses)
    today = entries.where(F.col("day") == F.lit(day)).select("ap_isu_id", "year", "qualification").distinct()
    if prev is None:
        return today
    before = entries.where(F.col("day") == F.lit(prev)).select(
        F.col("ap_isu_id").alias("_a"), F.col("year").alias("_y")
    )
    cond = (F.col("ap_isu_id") == F.col("_a")) & (F.col("year") == F.col("_y"))
    return today.join(before, cond, "left_anti")


def course_status_transitions(changes: DataFrame) -> DataFrame:
    """Status transitions per day from the change log."""
    w = Window.partitionBy("id").orderBy("update_ts")
    t = changes.select(
        "id", "update_ts", F.col("status").alias("to_status"),
        F.lag("status").over(w).alias("from_status"),
        F.lag("update_ts").over(w).alias("_prev_ts"),
    )
    return (
        t.where(F.col("_prev_ts").isNotNull() & ~F.col("from_status").eqNullSafe(F.col("to_status")))
        .groupBy(F.to_date("update_ts").alias("day"), "from_status", "to_status")
        .agg(F.count(F.lit(1)).alias("courses"))
    )


def vanished_documents(raw_docs: DataFrame, plan_documents: DataFrame) -> DataFrame:
    """Current documents the latest load no longer returned."""
    seen = raw_docs.groupBy("id").agg(
        F.max("load_ts").alias("last_seen"), F.max(F.to_date("load_ts")).alias("_last_day")
    )
    top = raw_docs.agg(F.max(F.to_date("load_ts")).alias("_top"))
    cur = plan_documents.where("is_current").select("id", "valid_from")
    return (
        cur.join(seen, "id")
        .join(top, F.col("_last_day") < F.col("_top"))
        .select("id", "last_seen", "valid_from")
    )


def editor_violations(e: DataFrame) -> DataFrame:
    """Editor values longer than the editor dimension allows (``e``: editor
    elements of the current unit-course rows)."""
    parts = [
        e.where(F.char_length(F.col(c)) > n).select(
            "editor_id", F.lit(c).alias("column_name"), F.col(c).alias("value"),
            F.char_length(F.col(c)).alias("length"),
        )
        for c, n in EDITOR_LIMITS.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def course_unit_mismatch(course_details: DataFrame, unit_objects: DataFrame) -> DataFrame:
    """Courses whose detail response names a unit they are not listed under."""
    listed = (
        unit_objects.where(F.col("wp_id").isNotNull())
        .groupBy(F.col("wp_id").alias("id"))
        .agg(F.array_sort(F.collect_set("fak_id")).alias("listed_units"))
    )
    d = course_details.select(
        "id", J.typed_field(J.parse("structural_unit"), "$.id", "bigint").alias("detail_unit")
    )
    j = d.join(listed, "id")
    return j.where(
        F.col("detail_unit").isNull() | ~F.array_contains("listed_units", F.col("detail_unit"))
    ).select("id", "detail_unit", "listed_units")


def plan_file_conflicts(files: DataFrame) -> DataFrame:
    """Plans whose old and current description files disagree on intake
    year, training period or faculty."""
    idx = plan_file_index(files).withColumn("_doc", J.parse("content"))
    ok = J.is_object(F.col("_doc")) & J.is_array(J.field(F.col("_doc"), "$.result"))
    first = J.field(F.col("_doc"), "$.result[0]")
    fields = ["selection_year", "training_period", "faculty_name"]
    parsed = idx.where(ok & first.isNotNull()).select(
        "ap_isu_id", "is_old", *[J.text_field(first, f"$.{f}").alias(f) for f in fields]
    )
    old = parsed.where("is_old").select("ap_isu_id", *[F.col(f).alias(f"_o_{f}") for f in fields])
    new = parsed.where(~F.col("is_old")).select("ap_isu_id", *[F.col(f).alias(f"_n_{f}") for f in fields])
    j = old.join(new, "ap_isu_id")
    stacked = j.select(
        "ap_isu_id",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f).alias("field"), F.col(f"_o_{f}").alias("old_value"), F.col(f"_n_{f}").alias("new_value"))
                    for f in fields
                ]
            )
        ).alias("_f"),
    ).select("ap_isu_id", "_f.*")
    return stacked.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def repeated_records_per_load(read) -> DataFrame:
    """Per listing table and load: records, ids, repeated ids, exact repeats."""
    parts = []
    for name in ("plan_docs", "practices", "assessments"):
        t = read(name)
        day = F.to_date("load_ts").alias("day")
        per_id = t.groupBy(day, "id").agg(F.count(F.lit(1)).alias("_n"))
        ids = per_id.groupBy("day").agg(
            F.sum("_n").alias("records"),
            F.count(F.lit(1)).alias("ids"),
            F.count(F.when(F.col("_n") > 1, 1)).alias("repeated_ids"),
        )
        rows = t.groupBy(*t.columns).agg(F.count(F.lit(1)).alias("_n")).groupBy(
            F.to_date("load_ts").alias("day")
        ).agg(F.sum(F.col("_n") - 1).alias("exact_repeats"))
        parts.append(ids.join(rows, "day").select(F.lit(name).alias("source"), "day", "records", "ids", "repeated_ids", "exact_repeats"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "source", "day", *[F.col(c).cast("bigint").alias(c) for c in ("records", "ids", "repeated_ids", "exact_repeats")]
    )


def pick_plan_files(files: DataFrame, raw_docs: DataFrame) -> DataFrame:
    """For each requested plan id: the chosen file and whether it parses."""
    chosen = pick_files(files, requested_plan_ids(raw_docs))
    doc = J.parse("content")
    arr = J.field(doc, "$.result")
    parsed = F.coalesce(J.is_object(doc) & J.is_array(arr), F.lit(False))
    return chosen.select(
        "ap_isu_id",
        "file_name",
        F.col("file_name").isNotNull().alias("found"),
        parsed.alias("parsed"),
        F.when(parsed, F.size(J.elements(arr))).cast("int").alias("records"),
    )


def read_parent_child(responses: DataFrame) -> DataFrame:
    """One row per course of usable by-year responses, with the parent plan fields."""
    good = R.usable(R.classify(responses, R.OBJECT))
    d = F.col("doc")
    ex = good.select(
        "key", "fetched_at",
        J.typed_field(d, "$.id", "bigint").alias("id"),
        J.typed_field(d, "$.ap_isu_id", "bigint").alias("ap_isu_id"),
        J.text_field(d, "$.title").alias("title"),
        F.explode(J.elements(J.field(d, "$.work_programs"))).alias("_w"),
    )
    w = F.col("_w")
    return ex.select(
        "key", "fetched_at", "id", "ap_isu_id", "title",
        J.typed_field(w, "$.id", "bigint").alias("course_id"),
        J.text_field(w, "$.discipline_code").alias("discipline_code"),
        J.text_field(w, "$.title").alias("course_title"),
        J.text_field(w, "$.year").alias("year"),
        J.typed_field(w, "$.semester", "int").alias("semester"),
        J.typed_field(w, "$.zuns", "int").alias("zuns"),
    )


def course_sketches(raw_units: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per unit, a HyperLogLog sketch (DataSketches) of the course ids listed.

    Sketches are exact for small sets, merge in any order, and can be kept
    per load and unioned (``hll_union_agg``) so a refresh only sketches the
    new load.
    """
    objs = unit_course_objects(raw_units).where(F.col("wp_id").isNotNull())
    return objs.groupBy("fak_id").agg(F.hll_sketch_agg("wp_id", lg_k).alias("sketch"))


def approx_distinct_courses_by_unit(raw_units: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct courses per unit over all loads.

    With ``lg_k`` 14 the relative standard error is below 1%, so the 5%
    bound holds with a wide margin; small sets are counted exactly. The
    estimate does not depend on row order or partitioning.
    """
    return course_sketches(raw_units, lg_k).select(
        "fak_id",
        F.greatest(F.round(F.hll_sketch_estimate("sketch")), F.lit(1)).cast("bigint").alias("approx_courses"),
    )


def approx_description_length_quantiles(mart_courses: DataFrame, courses: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of description length per unit."""
    lengths = latest_descriptions(courses, prefer_longest=True).select("wp_id", "_len")
    u = mart_courses.where(F.col("wp_id").isNotNull() & F.col("unit_id").isNotNull()).select("wp_id", "unit_id")
    j = u.join(lengths, "wp_id", "left").withColumn("_len", F.coalesce(F.col("_len"), F.lit(0)))
    q = F.percentile_approx("_len", [0.5, 0.9], accuracy)
    return j.groupBy("unit_id").agg(F.count(F.lit(1)).alias("courses"), q.alias("_q")).select(
        "unit_id", "courses", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90")
    )


def most_shared_courses(elements: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` courses by the number of current documents carrying them."""
    el = elements.where(F.col("wp_id").isNotNull())
    per = el.groupBy("wp_id").agg(
        F.count_distinct("id").alias("documents"), F.min("title").alias("title")
    )
    top = per.orderBy(F.col("documents").desc(), F.col("wp_id").asc()).limit(k)
    w = Window.orderBy(F.col("documents").desc(), F.col("wp_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        F.col("wp_id").alias("id"),
        "title",
        "documents",
    )


def unit_title_history(raw_units: DataFrame) -> DataFrame:
    """Per unit, every title it was listed under: the first and last load
    time that carried it and the number of load days, so that renames
    (including changes of spacing) are visible. Reads every received row,
    whether or not its course object parses."""
    return raw_units.groupBy("fak_id", "fak_title").agg(
        F.min("load_ts").alias("first_seen"),
        F.max("load_ts").alias("last_seen"),
        F.count_distinct(F.to_date("load_ts")).cast("bigint").alias("loads"),
    )


def _editor_pairs(unit_rows: DataFrame) -> DataFrame:
    """Distinct (unit, version, course id, editor id) of the versioned
    unit-course rows; course objects without an integer id and editors
    without an id are left out."""
    doc = F.col("_doc")
    e = F.col("_e")
    return (
        unit_rows.select("fak_id", "valid_from", J.parse("wp_list").alias("_doc"))
        .select(
            "fak_id",
            "valid_from",
            J.integer_field(doc, "$.id").alias("wp_id"),
            F.explode(J.elements(J.field(doc, "$.editors"))).alias("_e"),
        )
        .select(
            "fak_id", "valid_from", "wp_id",
            F.when(J.is_object(e), J.typed_field(e, "$.id", "bigint")).alias("editor_id"),
        )
        .where(F.col("wp_id").isNotNull() & F.col("editor_id").isNotNull())
        .distinct()
    )


def editor_activity_by_load(unit_rows: DataFrame) -> DataFrame:
    """Editors added to or removed from course editor lists.

    ``unit_rows`` is the versioned unit-course table, every version. Each
    version of a unit is compared with that unit's previous version: a
    (course, editor) pair only in the newer version was ``added``, one only
    in the older version was ``removed``; both are dated ``changed_at``, the
    newer version's ``valid_from``. A unit's first version is its baseline.
    The pairs are joined on their full key, so one large unit spreads over
    many tasks; only the version chain (one row per unit version) is
    windowed per unit.
    """
    pairs = _editor_pairs(unit_rows)
    w = Window.partitionBy("fak_id").orderBy("valid_from")
    chain = unit_rows.select("fak_id", "valid_from").distinct().select(
        "fak_id",
        "valid_from",
        F.lag("valid_from").over(w).alias("prev_from"),
        F.lead("valid_from").over(w).alias("next_from"),
    )
    keyed = pairs.join(chain, ["fak_id", "valid_from"])
    key = ["fak_id", "wp_id", "editor_id"]

    def other(at: str) -> DataFrame:
        return pairs.select(*key, F.col("valid_from").alias(at))

    added = (
        keyed.where(F.col("prev_from").isNotNull())
        .join(other("prev_from"), [*key, "prev_from"], "left_anti")
        .select("fak_id", F.col("valid_from").alias("changed_at"), "wp_id", "editor_id", F.lit("added").alias("change"))
    )
    removed = (
        keyed.where(F.col("next_from").isNotNull())
        .join(other("next_from"), [*key, "next_from"], "left_anti")
        .select("fak_id", F.col("next_from").alias("changed_at"), "wp_id", "editor_id", F.lit("removed").alias("change"))
    )
    return added.unionByName(removed)


def stale_course_details(plan_documents: DataFrame, detail_responses: DataFrame) -> DataFrame:
    """Courses whose latest usable detail response is older than the newest
    plan-document version that lists them, or that have none: the courses
    to fetch again. ``plan_documents`` is the versioned table, every
    version; both sides are reduced to one row per course before the join.
    """
    carried = (
        course_elements(plan_documents, ["valid_from"])
        .where(F.col("wp_id").isNotNull())
        .groupBy("wp_id")
        .agg(F.max("valid_from").alias("carried_since"))
    )
    fetched = (
        R.usable(classify_course_details(detail_responses))
        .select(J.integer_field(F.col("doc"), "$.id").alias("wp_id"), "fetched_at")
        .groupBy("wp_id")
        .agg(F.max("fetched_at").alias("detail_fetched_at"))
    )
    return (
        carried.join(fetched, "wp_id", "left")
        .where(F.col("detail_fetched_at").isNull() | (F.col("detail_fetched_at") < F.col("carried_since")))
        .select("wp_id", "carried_since", "detail_fetched_at")
    )
