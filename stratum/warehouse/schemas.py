"""Declared schemas of the raw input tables, as DDL strings.

Timestamps are wall-clock UTC with no zone (``timestamp_ntz``); JSON
payloads stay ``string`` until a load parses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_table

RAW_TABLES = {
    "plan_docs": "load_ts timestamp_ntz, page int, id bigint, "
    "academic_plan_in_field_of_study string, wp_in_academic_plan string",
    "unit_courses": "load_ts timestamp_ntz, fak_id bigint, fak_title string, wp_list string",
    "plan_detail_responses": "key bigint, fetched_at timestamp_ntz, status int, body string",
    "course_detail_responses": "key bigint, fetched_at timestamp_ntz, status int, body string",
    "markup_responses": "key bigint, fetched_at timestamp_ntz, status int, body string",
    "by_year_responses": "key bigint, fetched_at timestamp_ntz, status int, body string",
    "plan_files": "file_name string, modified_at timestamp_ntz, content string",
    "online_course_pages": "run_id bigint, fetched_at timestamp_ntz, page int, status int, body string",
    "practices": "load_ts timestamp_ntz, page int, id bigint, discipline_code string, title string, "
    "description string, year string, authors string, op_leader string, language string, "
    "qualification string, kind_of_practice string, type_of_practice string, "
    "format_practice string, ze_v_sem string, number_of_semesters string, "
    "practice_base string, structural_unit string, bibliographic_reference string, "
    "prerequisites string, outcomes string",
    "assessments": "load_ts timestamp_ntz, page int, id bigint, type string, name string, "
    "description string, check_point boolean, deadline int, semester int, "
    "min decimal(38,18), max decimal(38,18), descipline_sections string, "
    "evaluation_criteria string, wp_id bigint",
}

RESPONSE_LOGS = (
    "plan_detail_responses",
    "course_detail_responses",
    "markup_responses",
    "by_year_responses",
)


def raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Raw input table ``name`` from folder ``base``, with its declared schema."""
    return read_table(spark, base, name, RAW_TABLES[name])
