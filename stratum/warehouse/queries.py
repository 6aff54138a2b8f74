"""Named jobs over a folder of raw tables: each takes ``(spark, base)`` and
returns a DataFrame. Parameters take the values the dashboards use unless
given.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import pages
from ..sources.tables import table_pattern
from . import analysis as A
from . import audits, prerequisites, slices, study_plans
from . import reports as Rp
from . import staging as S
from .model import DETAIL, MARTS, STAGING, Warehouse


def _w(spark: SparkSession, base: str, **kw) -> Warehouse:
    return Warehouse(spark, base, **kw)


# ---------------------------------------------------------------- staging

# Each keeps the rows it can't use, with the reason: see Warehouse.quarantine.

def _kept(w: Warehouse, name: str) -> DataFrame:
    """Rows of table ``name``, after the ones it rejected are set aside."""
    table = getattr(w, name)
    w.set_aside(name, table.quarantine if isinstance(table, S.Staged) else table.violations)
    return table.rows


def stage_plan_documents(spark, base, **kw) -> DataFrame:
    return _kept(_w(spark, base, **kw), "plan_documents")


def stage_practices(spark, base, **kw) -> DataFrame:
    return _kept(_w(spark, base, **kw), "practices")


def stage_unit_courses(spark, base, **kw) -> DataFrame:
    return _kept(_w(spark, base, **kw), "unit_courses")


def stage_online_courses(spark, base, **kw) -> DataFrame:
    return _kept(_w(spark, base, **kw), "online_courses")


def stage_evaluation_tools(spark, base) -> DataFrame:
    return _w(spark, base).evaluation_tools


def stage_plan_details(spark, base, **kw) -> DataFrame:
    return _kept(_w(spark, base, **kw), "plan_details")


def stage_course_details(spark, base, **kw) -> DataFrame:
    return _kept(_w(spark, base, **kw), "course_details")


def stage_course_changes(spark, base) -> DataFrame:
    return _w(spark, base).course_changes


def stage_markup(spark, base, **kw) -> DataFrame:
    return _kept(_w(spark, base, **kw), "markup")


def stage_plan_descriptions(spark, base, **kw) -> DataFrame:
    return _kept(_w(spark, base, **kw), "plan_descriptions")


def stage_plan_blocks(spark, base, **kw) -> DataFrame:
    return _kept(_w(spark, base, **kw), "plan_blocks")


def stage_courses_by_year(spark, base, **kw) -> DataFrame:
    return _kept(_w(spark, base, **kw), "courses_by_year")


# ---------------------------------------------------------------- detail

def _built(spark: SparkSession, base: str, **kw) -> Warehouse:
    """A warehouse that writes its detail tables too."""
    return _w(spark, base, persist=(STAGING, DETAIL), **kw)


def build_directions(spark, base, **kw) -> DataFrame:
    return _kept(_built(spark, base, **kw), "directions")


def build_levels(spark, base) -> DataFrame:
    return _built(spark, base).levels


def build_editors(spark, base, **kw) -> DataFrame:
    return _kept(_built(spark, base, **kw), "editors")


def build_states(spark, base, **kw) -> DataFrame:
    return _kept(_built(spark, base, **kw), "states")


def build_units(spark, base) -> DataFrame:
    return _built(spark, base).units


def build_plans(spark, base) -> DataFrame:
    return _built(spark, base).plans


def build_courses(spark, base) -> DataFrame:
    return _built(spark, base).courses


def build_course_editors(spark, base) -> DataFrame:
    return _built(spark, base).course_editors


def build_course_plans(spark, base) -> DataFrame:
    return _built(spark, base).course_plans


def build_markup(spark, base, **kw) -> DataFrame:
    return _kept(_built(spark, base, **kw), "markup_detail")


def build_online_courses(spark, base) -> DataFrame:
    return _built(spark, base).online_course_topics


# ---------------------------------------------------------------- marts

def mart_plans(spark, base) -> DataFrame:
    return _w(spark, base, persist=(STAGING, DETAIL, MARTS)).mart_plans


def mart_courses(spark, base) -> DataFrame:
    return _w(spark, base, persist=(STAGING, DETAIL, MARTS)).mart_courses


def mart_course_editors(spark, base) -> DataFrame:
    return _w(spark, base, persist=(STAGING, DETAIL, MARTS)).mart_course_editors


# ---------------------------------------------------------------- reports

def verified_plan_share(spark, base, year: int = 2023) -> DataFrame:
    return Rp.verified_plan_share(_w(spark, base).plans, year)


def wrong_workload_share(spark, base, year: int = 2023) -> DataFrame:
    return Rp.wrong_workload_share(_w(spark, base).plans, year)


def plan_kpis_by_year_level(spark, base) -> DataFrame:
    return Rp.plan_kpis_by_year_level(_w(spark, base).plans)


def approved_course_trend(spark, base, grain: str = "day") -> DataFrame:
    w = _w(spark, base)
    return Rp.approved_course_trend(w.courses, w.states.rows, grain)


def annotation_trend(spark, base, grain: str = "day") -> DataFrame:
    return Rp.annotation_trend(_w(spark, base).courses, grain)


def plan_approval_report(spark, base) -> DataFrame:
    w = _w(spark, base)
    return Rp.plan_approval_report(w.mart_plans, w.mart_courses, w.mart_course_editors)


def plan_workload_report(spark, base) -> DataFrame:
    w = _w(spark, base)
    return Rp.plan_workload_report(w.mart_plans, w.mart_course_editors)


def unmarked_course_count(spark, base, year: int = 2022) -> DataFrame:
    w = _w(spark, base)
    return Rp.unmarked_course_count(w.markup_detail.rows, w.course_plans, w.plans, year)


def courses_to_remark(spark, base, year: int = 2022, status: str = "AC") -> DataFrame:
    w = _w(spark, base)
    return Rp.courses_to_remark(
        w.markup_detail.rows, w.course_plans, w.plans, w.courses, w.states.rows, year, status
    )


# ---------------------------------------------------------------- analysis

def unit_course_summary(spark, base) -> DataFrame:
    w = _w(spark, base)
    return A.unit_course_summary(w.mart_courses, w.courses, w.course_editors)


def editor_course_load(spark, base) -> DataFrame:
    w = _w(spark, base)
    return A.editor_course_load(w.mart_course_editors, w.mart_courses)


def plan_course_summary(spark, base) -> DataFrame:
    w = _w(spark, base)
    return A.plan_course_summary(w.course_plans, w.mart_courses)


def orphan_course_codes(spark, base) -> DataFrame:
    w = _w(spark, base)
    return A.orphan_course_codes(w.courses, w.course_elements, w.unit_objects)


def multi_unit_courses(spark, base) -> DataFrame:
    return A.multi_unit_courses(_w(spark, base).raw("unit_courses"))


def api_failure_rates(spark, base) -> DataFrame:
    return A.api_failure_rates(_w(spark, base).raw)


def response_quarantine(spark, base) -> DataFrame:
    return A.response_quarantine(_w(spark, base).raw)


def missing_listing_pages(spark, base) -> DataFrame:
    return A.missing_listing_pages(_w(spark, base).raw("online_course_pages"))


def read_paged_listing(spark, base) -> DataFrame:
    return A.read_paged_listing(_w(spark, base).raw("online_course_pages"))


def markup_coverage_by_unit(spark, base) -> DataFrame:
    w = _w(spark, base)
    return A.markup_coverage_by_unit(w.unit_objects, w.markup_detail.rows)


def assessment_issues(spark, base) -> DataFrame:
    w = _w(spark, base)
    return A.assessment_issues(w.evaluation_tools, w.course_details.rows)


def approval_lead_time(spark, base) -> DataFrame:
    w = _w(spark, base)
    return A.approval_lead_time(w.course_changes, w.mart_courses)


def validity_intervals(spark, base) -> DataFrame:
    return A.validity_intervals(_w(spark, base).plan_documents.rows)


def plan_documents_as_of(spark, base, as_of=None) -> DataFrame:
    return A.plan_documents_as_of(_w(spark, base).plan_documents.rows, as_of)


def course_snapshot_diff(spark, base, day_a=None, day_b=None) -> DataFrame:
    return A.course_snapshot_diff(_w(spark, base).raw("plan_docs"), day_a, day_b)


def markup_codes_to_fetch(spark, base, as_of=None) -> DataFrame:
    w = _w(spark, base)
    return A.markup_codes_to_fetch(w.course_elements, w.raw("markup_responses"), as_of)


def latest_course_state(spark, base) -> DataFrame:
    return A.latest_course_state(_w(spark, base).course_changes)


def new_plan_entries(spark, base, day=None) -> DataFrame:
    return A.new_plan_entries(_w(spark, base).raw("plan_detail_responses"), day)


def course_status_transitions(spark, base) -> DataFrame:
    return A.course_status_transitions(_w(spark, base).course_changes)


def vanished_documents(spark, base) -> DataFrame:
    w = _w(spark, base)
    return A.vanished_documents(w.raw("plan_docs"), w.plan_documents.rows)


def editor_violations(spark, base) -> DataFrame:
    return A.editor_violations(_w(spark, base).editor_elements)


def course_unit_mismatch(spark, base) -> DataFrame:
    w = _w(spark, base)
    return A.course_unit_mismatch(w.course_details.rows, w.unit_objects)


def plan_file_conflicts(spark, base) -> DataFrame:
    return A.plan_file_conflicts(_w(spark, base).raw("plan_files"))


def repeated_records_per_load(spark, base) -> DataFrame:
    return A.repeated_records_per_load(_w(spark, base).raw)


def pick_plan_files(spark, base) -> DataFrame:
    w = _w(spark, base)
    return A.pick_plan_files(w.raw("plan_files"), w.raw("plan_docs"))


def read_parent_child(spark, base) -> DataFrame:
    return A.read_parent_child(_w(spark, base).raw("by_year_responses"))


def approx_distinct_courses_by_unit(spark, base) -> DataFrame:
    return A.approx_distinct_courses_by_unit(_w(spark, base).raw("unit_courses"))


def approx_description_length_quantiles(spark, base) -> DataFrame:
    w = _w(spark, base)
    return A.approx_description_length_quantiles(w.mart_courses, w.courses)


def most_shared_courses(spark, base, k: int = 20) -> DataFrame:
    return A.most_shared_courses(_w(spark, base).course_elements, k)


def kpis_by_slice(spark, base) -> DataFrame:
    w = _built(spark, base)
    return slices.kpis_by_slice(
        w.plans, w.course_plans, latest_states(w), w.course_editors, w.unit_objects, w.plan_descriptions.rows,
        A.read_parent_child(w.raw("by_year_responses")),
    )


def latest_states(w: Warehouse) -> DataFrame:
    return A.latest_course_state(w.course_changes)


def earliest_course_stage(spark, base) -> DataFrame:
    w = _w(spark, base)
    return prerequisites.earliest_course_stage(w.markup.rows, w.work)


def unmet_prerequisites(spark, base) -> DataFrame:
    w = _w(spark, base)
    return prerequisites.unmet_prerequisites(w.raw("by_year_responses"), w.markup.rows)


def check_detail_links(spark, base) -> DataFrame:
    """For every link between detail tables, how many rows point nowhere."""
    w = _built(spark, base)
    links = [
        ("build_courses.unit_id", w.courses, w.units, "id"),
        ("build_courses.wp_status", w.courses, w.states.rows, "id"),
        ("build_course_editors.editor_id", w.course_editors, w.editors.rows, "id"),
        ("build_course_editors.wp_id", w.course_editors, w.courses, "wp_id"),
        ("build_course_plans.wp_id", w.course_plans, w.courses, "wp_id"),
        ("build_markup.id", w.markup_detail.rows, w.courses, "wp_id"),
        ("build_course_plans.up_id", w.course_plans, w.plans, "app_isu_id"),
    ]
    checked = [audits.check_link(link, left, link.split(".")[1], right, target) for link, left, right, target in links]
    return reduce(DataFrame.unionByName, checked)


def load_audit(spark, base, min_id: int = 7290) -> DataFrame:
    """What became of every record received, per source and daily load."""
    w = _w(spark, base, min_id=min_id)
    docs, practices, details = w.raw("plan_docs"), w.raw("practices"), w.raw("plan_detail_responses").where(F.col("key") > min_id)
    documents, answers = S.plan_doc_records(docs), S.plan_detail_records(details, min_id)
    internships, broken = S.practice_snapshots(practices)
    return reduce(DataFrame.unionByName, [
        audits.load_fates("plan_docs", "load_ts", docs, documents.quarantine, documents.rows, w.plan_documents.rows),
        audits.load_fates("practices", "load_ts", practices, broken, internships, w.practices.rows),
        audits.load_fates("plan_detail_responses", "fetched_at", details, answers.quarantine, answers.rows, w.plan_details.rows),
    ])


def fetch_paged_listing(spark, base, **kw) -> DataFrame:
    """Fetch the online-course listing of every run, answered from its log."""
    w = _w(spark, base, **kw)
    log = w.raw("online_course_pages")
    landed = pages.fetch_paged_listing(log.select("run_id"), pages.replayed(log), w.work)
    w.set_aside("listing_pages", pages.failed_pages(landed))
    return landed


def build_plan_disciplines(spark, base) -> DataFrame:
    w = _built(spark, base)
    return w.keep("plan_disciplines", study_plans.build_plan_disciplines(w.plan_blocks.rows), DETAIL)


def plan_course_revisions(spark, base) -> DataFrame:
    return study_plans.plan_course_revisions(_w(spark, base).plan_documents.rows)


def plan_assessment_calendar(spark, base) -> DataFrame:
    w = _w(spark, base)
    return study_plans.plan_assessment_calendar(w.evaluation_tools, w.course_plans)


def plan_responsibility_report(spark, base) -> DataFrame:
    w = _built(spark, base)
    return study_plans.plan_responsibility_report(
        w.mart_plans, w.course_plans, w.mart_courses, w.mart_course_editors, w.plan_descriptions.rows
    )


def intake_year_scorecard(spark, base, years: tuple[int, ...] = (2023, 2024)) -> DataFrame:
    w = _w(spark, base)
    return study_plans.intake_year_scorecard(w.plans, w.course_plans, latest_states(w), years)


def dashboard_history(spark, base, years: tuple[int, ...] = (2023, 2024)) -> DataFrame:
    """The dashboard figures of every load day, from all versions kept in staging."""
    w = _w(spark, base)
    days = w.raw("plan_docs").select(F.to_date("load_ts").alias("day"))
    days = days.unionByName(w.raw("plan_detail_responses").select(F.to_date("fetched_at").alias("day")))
    return study_plans.dashboard_history(w.plan_details.rows, w.course_changes, days, years)


def export_marts(spark, base, store: str | None = None) -> DataFrame:
    """The three marts as CSV files in ``store``, and every row as read back from them."""
    from ..plans.jobs import export_marts as run
    from ..session import run_folder

    return run(_w(spark, base, persist=(STAGING, DETAIL, MARTS)), store or run_folder(spark, "export"))


def course_mart_changes(spark, base, store: str | None = None) -> DataFrame:
    from ..plans.mart_changes import course_mart_changes as run
    from ..session import run_folder

    return run(spark, base, store or run_folder(spark, "course_mart_changes"))


def stable_state_ids(spark, base) -> DataFrame:
    from .detail import stable_state_ids as build

    w = _w(spark, base)
    days = w.raw("plan_docs").select(F.to_date("load_ts").alias("day"))
    return build(w.plan_documents.rows, days)


def fetch_by_key(spark, base) -> DataFrame:
    """Land one plan-detail response per plan document id named in the
    plan-document listing, answered from the landed plan-detail log."""
    from ..sources.fetch import replay_by_key

    w = _w(spark, base)
    return replay_by_key(w.raw("plan_docs").select(F.col("id").alias("key")), w.raw("plan_detail_responses"))


# ---------------------------------------------------------------- jobs and streams
# Each run writes under a fresh folder of the shared spark.checkpoint.dir.

def restart_plan_document_load(spark, base) -> DataFrame:
    from ..plans.jobs import restart_plan_document_load as run
    from ..session import run_folder

    return run(spark, base, run_folder(spark, "restart_plan_document_load"))


def api_staging_run(spark, base) -> DataFrame:
    from ..plans.jobs import api_staging_run as run
    from ..session import run_folder

    return run(spark, base, run_folder(spark, "api_staging_run"))


def upsert_dimensions(spark, base) -> DataFrame:
    from ..plans.dimensions import upsert_dimensions as run
    from ..session import run_folder

    return run(spark, base, run_folder(spark, "upsert_dimensions"))


def refresh_detail_layer(spark, base) -> DataFrame:
    from ..plans.jobs import refresh_detail_layer as run

    return run(spark, base)


def refresh_marts(spark, base) -> DataFrame:
    from ..plans.jobs import refresh_marts as run

    return run(spark, base)


def daily_warehouse_refresh(spark, base) -> DataFrame:
    from ..plans.jobs import daily_warehouse_refresh as run
    from ..session import run_folder

    return run(spark, base, run_folder(spark, "daily_warehouse_refresh"))


def stream_response_failures(spark, base) -> DataFrame:
    from ..session import run_folder
    from ..streaming.monitoring import stream_response_failures as run

    return run(spark, base, run_folder(spark, "stream_response_failures"))


def stream_approved_course_trend(spark, base) -> DataFrame:
    from ..session import run_folder
    from ..streaming.monitoring import stream_approved_course_trend as run

    return run(spark, base, run_folder(spark, "stream_approved_course_trend"))


def unit_title_history(spark, base) -> DataFrame:
    return A.unit_title_history(_w(spark, base).raw("unit_courses"))


def editor_activity_by_load(spark, base) -> DataFrame:
    return A.editor_activity_by_load(_w(spark, base).unit_courses.rows)


def stale_course_details(spark, base) -> DataFrame:
    w = _w(spark, base)
    return A.stale_course_details(w.plan_documents.rows, w.raw("course_detail_responses"))
