"""Detail layer: dimensions, facts and bridges built from staging tables.

Dimensions get serial surrogate ids from ``operators.merge.dense_sequence``
(no single-task window). Facts and bridges are rebuilt as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.text import decode, extract_code
from ..operators.merge import dense_sequence
from ..operators.quality import split_violations
from ..operators.select import asc, first_per_key
from .staging import AP, WP, course_elements


@dataclass
class Built:
    """A detail table and the rows that broke its column rules."""

    rows: DataFrame
    violations: DataFrame


# Degree level by training period in years: '2' master, '4' bachelor, others specialist.
LEVEL_LABELS = {"2": "магистратура", "4": "бакалавриат"}
LEVEL_DEFAULT = "специалитет"

# Course status labels by code: approved, archived, in review, in rework; others in progress.
STATE_LABELS = {"AC": "одобрено", "AR": "архив", "EX": "на экспертизе", "RE": "на доработке"}
STATE_DEFAULT = "в работе"
APPROVED_LABEL = STATE_LABELS["AC"]


def state_label(code):
    return decode(code, STATE_LABELS, STATE_DEFAULT)


# ---------------------------------------------------------------- dimensions

def number_labels(rows: DataFrame, label: str) -> DataFrame:
    """Ids 1, 2, ... in code-point order of ``label``.

    Only for dimensions keyed by a fixed label set (five states, three
    levels): the rows are at most that many, so one ordered window over
    them costs nothing and needs no sampling job.
    """
    return rows.withColumn("id", F.row_number().over(Window.orderBy(F.col(label).asc())).cast("int"))


def build_directions(descriptions: DataFrame) -> Built:
    """Fields of study: one row per direction code, smallest direction id wins."""
    cands = descriptions.select("direction_id", "direction_code", "direction_name").distinct()
    ok, bad = split_violations(
        cands, {"direction_code": 10, "direction_name": 100}, integer_text={"direction_id": "int"}
    )
    ok = ok.withColumn("direction_id", F.col("direction_id").cast("int"))
    coded = first_per_key(
        ok.where(F.col("direction_code").isNotNull()),
        ["direction_code"],
        [asc("direction_id"), asc("direction_name")],
    )
    rows = coded.unionByName(ok.where(F.col("direction_code").isNull()))
    numbered = dense_sequence(
        rows,
        [
            F.col("direction_code").asc_nulls_last(),
            F.col("direction_id").asc_nulls_last(),
            F.col("direction_name").asc_nulls_last(),
        ],
    )
    return Built(numbered.select("id", "direction_id", "direction_code", "direction_name"), bad)


def build_levels(descriptions: DataFrame) -> DataFrame:
    """Degree levels from training periods; smallest period per label."""
    periods = descriptions.select("training_period").distinct().withColumn(
        "level_name", decode(F.col("training_period"), LEVEL_LABELS, LEVEL_DEFAULT)
    )
    rows = first_per_key(periods, ["level_name"], [asc("training_period")])
    return number_labels(rows, "level_name").select("id", "training_period", "level_name")


EDITOR_FIELDS = ["username", "first_name", "last_name", "email", "isu_number"]
EDITOR_LIMITS = {"username": 50, "first_name": 50, "last_name": 50, "email": 50, "isu_number": 6}


def unit_course_objects(unit_rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Course objects of unit-course rows: ``fak_id``, ``fak_title``,
    ``wp_id``, ``wp_title``, ``discipline_code`` and the parsed ``_doc``,
    plus the ``keep`` columns of the row."""
    d = J.parse("wp_list")
    return unit_rows.select(*keep, "fak_id", "fak_title", d.alias("_doc")).select(
        *keep,
        "fak_id",
        "fak_title",
        J.integer_field(F.col("_doc"), "$.id").alias("wp_id"),
        J.text_field(F.col("_doc"), "$.title").alias("wp_title"),
        J.text_field(F.col("_doc"), "$.discipline_code").alias("discipline_code"),
        "_doc",
    )


def editor_elements(unit_rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per element of each course's ``editors`` array: ``wp_id``,
    ``editor_id`` and the five text fields, plus the ``keep`` columns of the row."""
    objs = unit_course_objects(unit_rows, keep)
    ex = objs.select(*keep, "wp_id", F.explode(J.elements(J.field(F.col("_doc"), "$.editors"))).alias("_e"))
    e = F.col("_e")
    return ex.select(
        *keep,
        "wp_id",
        F.when(J.is_object(e), J.typed_field(e, "$.id", "bigint")).alias("editor_id"),
        *[J.text_field(e, f"$.{f}").alias(f) for f in EDITOR_FIELDS],
    )


def build_editors(editors: DataFrame) -> Built:
    """Editors: one row per id, the smallest candidate (NULL after values).

    ``editors`` is ``editor_elements`` of the current unit-course rows."""
    cands = editors.select(
        F.col("editor_id").alias("id"), *EDITOR_FIELDS
    ).distinct()
    ok, bad = split_violations(cands, EDITOR_LIMITS)
    keyed = first_per_key(
        ok.where(F.col("id").isNotNull()), ["id"], [asc(f) for f in EDITOR_FIELDS]
    )
    return Built(keyed.unionByName(ok.where(F.col("id").isNull())), bad)


def state_codes(elements: DataFrame) -> DataFrame:
    """Distinct course status codes (NULL included) with their labels, from
    ``course_elements`` of the current plan documents."""
    return (
        elements
        .select(F.col("status").alias("cop_state"))
        .distinct()
        .withColumn("state_name", state_label(F.col("cop_state")))
    )


def build_states(elements: DataFrame) -> Built:
    """Status dimension: one row per label, smallest non-NULL code, ids by label."""
    ok, bad = split_violations(state_codes(elements), {"cop_state": 2})
    rows = first_per_key(ok, ["state_name"], [asc("cop_state")])
    return Built(number_labels(rows, "state_name").select("id", "cop_state", "state_name"), bad)


def build_units(current_unit_rows: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Units with the faculty id found by matching the unit title to
    descriptions' faculty names (exact text)."""
    units = current_unit_rows.select("fak_id", "fak_title").distinct()
    fac = descriptions.select(
        F.col("faculty_name").alias("fak_title"),
        F.col("faculty_id").try_cast("bigint").alias("faculty_id"),
    ).where(F.col("faculty_id").isNotNull()).distinct()
    return (
        units.join(fac, "fak_title", "left")
        .groupBy(F.col("fak_id").alias("id"))
        .agg(F.min("fak_title").alias("unit_title"), F.min("faculty_id").alias("faculty_id"))
    )


# ---------------------------------------------------------------- facts and bridges

def build_plans(current_details: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per plan-array entry of current plan details (repeats kept),
    with the ``keep`` columns of the details."""
    ex = current_details.select(
        *keep, "ap_isu_id", "on_check", "laboriousness",
        F.explode(J.elements(J.parse(AP))).alias("_e"),
    )
    e = F.col("_e")
    return ex.select(
        *keep,
        F.col("ap_isu_id").alias("app_isu_id"),
        "on_check",
        "laboriousness",
        J.typed_field(e, "$.year", "int").alias("year"),
        J.text_field(e, "$.qualification").alias("qualification"),
    )


def course_variants(elements: DataFrame) -> DataFrame:
    """Distinct (id, code, description, status) course variants with the
    latest ``update_ts`` of the document rows carrying them."""
    return (
        elements
        .groupBy("wp_id", "discipline_code", "description", "status")
        .agg(F.max("update_ts").alias("update_ts"))
    )


def build_courses(elements: DataFrame, unit_objects: DataFrame, states: DataFrame) -> DataFrame:
    """Course variants with title and unit looked up by discipline code (one
    row per matching unit-course row, or one with NULLs) and status mapped to
    the state id of its label (NULL for a NULL status).

    ``elements`` are the course elements of current plan documents (with
    ``update_ts``), ``unit_objects`` the course objects of current unit rows."""
    variants = course_variants(elements)
    listed = unit_objects.select(
        "discipline_code", "wp_title", F.col("fak_id").alias("unit_id")
    )
    sid = states.select(F.col("state_name").alias("_label"), F.col("id").alias("_sid"))
    return (
        variants.join(listed, "discipline_code", "left")
        .withColumn("_label", F.when(F.col("status").isNotNull(), state_label(F.col("status"))))
        .join(sid, "_label", "left")
        .select(
            "wp_id",
            "discipline_code",
            "wp_title",
            F.col("_sid").cast("int").alias("wp_status"),
            "unit_id",
            F.col("description").alias("wp_description"),
            "update_ts",
        )
    )


def build_course_editors(editors: DataFrame) -> DataFrame:
    """Course-editor pairs, one per editor element (repeats kept)."""
    return editors.select("wp_id", "editor_id")


def build_course_plans(current_docs: DataFrame) -> DataFrame:
    """Every course of a document (padded with NULLs to the plan count)
    paired with every external plan id of it."""
    courses = F.transform(
        F.coalesce(J.elements(J.parse(WP)), F.array().cast("array<variant>")),
        lambda e: F.when(J.is_object(e), J.integer_field(e, "$.id")),
    )
    plans = F.transform(
        F.coalesce(J.elements(J.parse(AP)), F.array().cast("array<variant>")),
        lambda e: F.when(J.is_object(e), J.integer_field(e, "$.ap_isu_id")),
    )
    d = current_docs.select(courses.alias("_c"), plans.alias("_p"))
    pad = F.greatest(F.lit(0), F.size("_p") - F.size("_c"))
    padded = F.concat(F.col("_c"), F.array_repeat(F.lit(None).cast("bigint"), pad))
    return (
        d.where(F.size("_p") > 0)
        .select(padded.alias("_c"), "_p")
        .select(F.explode("_c").alias("wp_id"), "_p")
        .select("wp_id", F.explode("_p").alias("up_id"))
    )


def build_markup(markup: DataFrame) -> Built:
    """Markup with prerequisite and outcome counts; non-array values and
    counts beyond ``smallint`` are violations with a NULL count."""
    out = markup
    viol = []
    for c in ("prerequisites", "outcomes"):
        n = F.json_array_length(F.col(c))
        out = out.withColumn(f"_{c}_n", n)
        viol.append(
            markup.withColumn("_n", F.json_array_length(F.col(c))).where(
                F.col(c).isNotNull() & (F.col("_n").isNull() | (F.col("_n") > 32767))
            ).select(
                "id", F.lit(c).alias("column_name"), F.col(c).alias("value"),
                F.when(F.col("_n").isNull(), F.lit("not a JSON array"))
                .otherwise(F.lit("more than 32767 elements")).alias("reason"),
            )
        )
    rows = out.select(
        "id", "title", "discipline_code", "prerequisites", "outcomes",
        *[
            F.when(F.col(f"_{c}_n") <= 32767, F.col(f"_{c}_n")).cast("smallint").alias(f"{c}_cnt")
            for c in ("prerequisites", "outcomes")
        ],
    )
    return Built(rows, viol[0].unionByName(viol[1]))


def build_online_courses(current_online: DataFrame) -> DataFrame:
    """Distinct (course, title, institution title, numeric code) per linked topic."""
    topics = current_online.select(
        "id", "title",
        J.text_field(J.parse("institution"), "$.title").alias("institution"),
        F.explode(J.elements(J.parse("topic_with_online_course"))).alias("_t"),
    )
    code = J.text_field(F.col("_t"), "$.discipline_section.work_program.discipline_code")
    return topics.select("id", "title", "institution", extract_code(code).alias("discipline_code")).distinct()


def stable_state_ids(plan_documents: DataFrame, load_days: DataFrame) -> DataFrame:
    """The status dimension after running ``build_states`` once per load,
    keeping every label's first id and numbering new labels after the
    largest id, in label order.

    Computed in one pass instead of one run per load: a code is present at
    run ``d`` when some version carrying it is current then. Versions are
    first reduced to distinct (code, first day, end day) spans, which only
    the code dictionary and the calendar bound, and only those spans are
    expanded over the load days. A label's id order is (first run present,
    label); its code is the one computed at the last run it is present.
    """
    w = Window.partitionBy("id").orderBy("valid_from")
    versions = plan_documents.select(
        "id", "valid_from", WP, F.lead("valid_from").over(w).alias("valid_to")
    )
    spans = (
        course_elements(versions, ["valid_from", "valid_to"])
        .select(
            F.col("status").alias("cop_state"),
            F.to_date("valid_from").alias("_from"),
            F.to_date("valid_to").alias("_to"),
        )
        .distinct()
    )
    days = load_days.select(F.col("day").alias("_day")).distinct()
    last_day = days.agg(F.max("_day")).first()[0]  # one date
    present = (
        spans.select(
            "cop_state",
            F.explode(
                F.sequence(
                    F.col("_from"),
                    F.coalesce(F.date_sub(F.col("_to"), 1), F.lit(last_day)),
                )
            ).alias("_day"),
        )
        .join(days, "_day", "left_semi")
        .distinct()
    )
    ok, _ = split_violations(present, {"cop_state": 2})
    per_run = ok.withColumn("state_name", state_label(F.col("cop_state"))).groupBy(
        "_day", "state_name"
    ).agg(F.min("cop_state").alias("cop_state"))
    labels = per_run.groupBy("state_name").agg(
        F.min("_day").alias("_first"),
        F.max_by("cop_state", "_day").alias("cop_state"),
    )
    ordered = Window.orderBy(F.col("_first").asc(), F.col("state_name").asc())
    return labels.select(
        F.row_number().over(ordered).cast("int").alias("id"), "cop_state", "state_name"
    )
