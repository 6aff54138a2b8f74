"""Staging layer: raw loads to versioned, upserted or appended staging tables.

Every load function takes raw DataFrames (see ``schemas.raw``) and returns a
``Staged`` pair: the staging table rows and the quarantined input with a
``reason``. A load is the calendar date of its timestamp; versioned tables
are built for all loads at once with the bulk history operators, and the
``merge_*`` functions advance a stored table by one load for daily runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.text import truncate_text
from ..operators.history import (
    append_changes,
    group_versions_from_loads,
    scd2_merge,
    scd2_merge_groups,
    versions_from_loads,
)
from ..operators.merge import append_new_rows
from ..operators.quality import split_violations
from ..operators.select import desc, first_per_key
from ..sources import responses as R


@dataclass
class Staged:
    """A staging table state and the input rows set aside from it."""

    rows: DataFrame
    quarantine: DataFrame


def _reasoned(df: DataFrame, reason: Column) -> DataFrame:
    return df.withColumn("reason", reason).where(F.col("reason").isNotNull())


# ---------------------------------------------------------------- plan documents

PLAN_DOC_COLUMNS = ["id", "academic_plan_in_field_of_study", "wp_in_academic_plan"]
AP, WP = "academic_plan_in_field_of_study", "wp_in_academic_plan"


def plan_doc_records(raw_docs: DataFrame) -> Staged:
    """Parse plan-document records; rows with a malformed JSON column are quarantined.

    Usable rows gain ``load`` (the load date) and ``_ap_n`` / ``_wp_n``,
    the canonical JSON of both arrays used for change detection.
    """
    d = raw_docs.withColumn("_ap_n", J.normalized(AP)).withColumn("_wp_n", J.normalized(WP))
    bad_ap = F.col(AP).isNotNull() & F.col("_ap_n").isNull()
    bad_wp = F.col(WP).isNotNull() & F.col("_wp_n").isNull()
    reason = F.when(bad_ap, F.lit(f"{AP} not JSON")).when(bad_wp, F.lit(f"{WP} not JSON"))
    quarantine = _reasoned(d, reason).drop("_ap_n", "_wp_n")
    good = d.where(~(bad_ap | bad_wp)).withColumn("load", F.to_date("load_ts"))
    return Staged(good, quarantine)


def plan_doc_checked(raw_docs: DataFrame) -> DataFrame:
    """Plan-document records with the ``reason`` they can't be used, NULL for
    usable ones; records that have been checked are returned as they are."""
    if "reason" in raw_docs.columns:
        return raw_docs
    reason = F.when(J.is_malformed(AP), F.lit(f"{AP} not JSON")).when(J.is_malformed(WP), F.lit(f"{WP} not JSON"))
    return raw_docs.withColumn("reason", reason)


def plan_doc_rejects(raw_docs: DataFrame) -> DataFrame:
    """Plan-document records with a malformed JSON column, with the reason."""
    return plan_doc_checked(raw_docs).where(F.col("reason").isNotNull())


def plan_doc_snapshots(good: DataFrame) -> DataFrame:
    """One record per document and load: the latest ``load_ts``, then the
    greater course-array text, then the greater plan-array text (NULL lowest)."""
    return first_per_key(good, ["id", "load"], [desc("load_ts"), desc(WP), desc(AP)])


def _plan_doc_rows(v: DataFrame) -> DataFrame:
    return v.select(
        "id",
        AP,
        WP,
        F.col("load_ts").alias("update_ts"),
        F.col("load_ts").alias("valid_from"),
        "is_current",
    )


def stage_plan_documents(raw_docs: DataFrame) -> Staged:
    """Versioned plan documents over all loads.

    A document opens a version when first seen or when either JSON array
    differs, as a JSON value, from its previous version; absent documents
    stay current. Both columns are kept exactly as received.
    """
    recs = plan_doc_records(raw_docs)
    snaps = plan_doc_snapshots(recs.rows)
    v = versions_from_loads(snaps, ["id"], "load", ["_ap_n", "_wp_n"])
    return Staged(_plan_doc_rows(v), recs.quarantine)


def merge_plan_documents(target: DataFrame | None, load_rows: DataFrame) -> DataFrame:
    """Next state of the plan-document table after one load's records."""
    good = plan_doc_checked(load_rows).where(F.col("reason").isNull()).drop("reason")
    snaps = plan_doc_snapshots(good.withColumn("load", F.to_date("load_ts"))).select(
        "id", AP, WP, F.col("load_ts").alias("update_ts"), F.col("load_ts").alias("valid_from")
    )
    if target is None:
        return snaps.withColumn("is_current", F.lit(True))
    return scd2_merge(target, snaps, ["id"], [AP, WP], form=J.normalized)


def current(table: DataFrame) -> DataFrame:
    """The live version of each key."""
    return table.where("is_current")


# ---------------------------------------------------------------- courses inside plan documents

def course_elements(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per course object of ``wp_in_academic_plan``.

    Gives ``pos`` (from 0), ``wp_id`` (integer id, else NULL),
    ``discipline_code``, ``title``, ``description`` and ``status`` as text,
    plus the ``keep`` columns of the document row. NULL, empty and
    non-array values give no rows.
    """
    arr = J.elements(J.parse(WP))
    exploded = docs.select(*keep, F.posexplode(arr).alias("pos", "_e"))
    e = F.col("_e")
    return exploded.where(J.is_object(e)).select(
        *keep,
        "pos",
        J.integer_field(e, "$.id").alias("wp_id"),
        J.text_field(e, "$.discipline_code").alias("discipline_code"),
        J.text_field(e, "$.title").alias("title"),
        J.text_field(e, "$.description").alias("description"),
        J.text_field(e, "$.status").alias("status"),
    )


def plan_entries(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per object of ``academic_plan_in_field_of_study``, with its
    integer ``ap_isu_id`` (else NULL) and ``pos``."""
    arr = J.elements(J.parse(AP))
    exploded = docs.select(*keep, F.posexplode(arr).alias("pos", "_e"))
    e = F.col("_e")
    return exploded.select(
        *keep, "pos", F.when(J.is_object(e), J.integer_field(e, "$.ap_isu_id")).alias("ap_isu_id")
    )


def course_change_snapshots(raw_docs: DataFrame) -> DataFrame:
    """Per load, one state per course id from all valid plan-document rows.

    Code and status are cut to 20 characters; the state with the latest
    ``update_ts`` wins, ties to the greatest status, description, title,
    code (NULL lowest).
    """
    good = raw_docs.where(~J.is_malformed(WP))
    el = course_elements(good, ["load_ts"]).where(F.col("wp_id").isNotNull())
    snap = el.select(
        F.col("wp_id").alias("id"),
        truncate_text(F.col("discipline_code"), 20).alias("discipline_code"),
        "title",
        "description",
        truncate_text(F.col("status"), 20).alias("status"),
        F.col("load_ts").alias("update_ts"),
    ).withColumn("load", F.to_date("update_ts"))
    return first_per_key(
        snap,
        ["id", "load"],
        [desc("update_ts"), desc("status"), desc("description"), desc("title"), desc("discipline_code")],
    )


CHANGE_TRACKED = ["discipline_code", "title", "description", "status"]
CHANGE_COLUMNS = ["id", "discipline_code", "title", "description", "status", "update_ts"]


def stage_course_changes(raw_docs: DataFrame) -> DataFrame:
    """Append-only course change log over all loads, oldest first.

    A course's state is logged when it has no logged row yet or when code,
    title, description or status differ from its latest logged row (NULL
    equal to NULL); a return to an older value counts as a change.
    """
    snaps = course_change_snapshots(raw_docs)
    v = versions_from_loads(snaps, ["id"], "load", CHANGE_TRACKED)
    return v.select(*CHANGE_COLUMNS)


# ---------------------------------------------------------------- internships

PRACTICE_LIMITS = {
    "discipline_code": 20,
    "language": 20,
    "practice_base": 20,
    "ze_v_sem": 30,
    "structural_unit": 30,
}


def practice_snapshots(raw_practices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per load, one row per internship id (latest load_ts, then page, then
    greater title and description); and the rows breaking column limits."""
    ok, bad = split_violations(raw_practices, PRACTICE_LIMITS)
    ok = ok.withColumn("load", F.to_date("load_ts"))
    snaps = first_per_key(
        ok, ["id", "load"], [desc("load_ts"), desc("page"), desc("title"), desc("description")]
    )
    return snaps, bad


def _practice_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in ("load_ts", "page", "load")]


def stage_practices(raw_practices: DataFrame) -> Staged:
    """Versioned internships: a version opens when title or description change."""
    snaps, bad = practice_snapshots(raw_practices)
    v = versions_from_loads(snaps, ["id"], "load", ["title", "description"])
    rows = v.select(*_practice_columns(snaps), F.col("load_ts").alias("valid_from"), "is_current")
    return Staged(rows, bad)


def merge_practices(target: DataFrame | None, load_rows: DataFrame) -> DataFrame:
    """Next state of the internship table after one load's records."""
    snaps, _ = practice_snapshots(load_rows)
    batch = snaps.select(*_practice_columns(snaps), F.col("load_ts").alias("valid_from"))
    if target is None:
        return batch.withColumn("is_current", F.lit(True))
    return scd2_merge(target, batch, ["id"], ["title", "description"])


# ---------------------------------------------------------------- unit course lists

def unit_course_parsed(raw_units: DataFrame) -> DataFrame:
    """Every unit-course row with ``_ok`` (``wp_list`` is a JSON object),
    its canonical text ``_wp_n`` and its ``load`` date; the text is parsed
    once per row."""
    doc = F.col("_doc")
    return (
        J.with_parsed(raw_units, "wp_list", "_doc")
        .withColumn("_ok", J.is_object(doc))
        .withColumn("_wp_n", F.when(J.is_object(doc), F.to_json(doc)))
        .drop("_doc")
        .withColumn("load", F.to_date("load_ts"))
    )


def unit_course_records(raw_units: DataFrame) -> Staged:
    """Unit-course rows with a JSON-object ``wp_list``; others are quarantined."""
    quarantine = _reasoned(
        raw_units, F.when(~J.is_object(J.parse("wp_list")), F.lit("wp_list not a JSON object"))
    )
    good = unit_course_parsed(raw_units).where("_ok").drop("_ok")
    return Staged(good, quarantine)


# A course object is compared by a 128-bit fingerprint of its canonical
# JSON text (two independently seeded 64-bit hashes of one string), so the
# multiset comparison shuffles 16 bytes per row instead of the whole object.
UNIT_MEMBERS = ["fak_title", "_wp_h1", "_wp_h2"]


def _fingerprint(df: DataFrame, col: str = "_wp_n") -> DataFrame:
    return df.withColumn("_wp_h1", F.xxhash64(F.lit(1), F.col(col))).withColumn(
        "_wp_h2", F.xxhash64(F.lit(2), F.col(col))
    )


def stage_unit_courses(raw_units: DataFrame, cut=None) -> Staged:
    """Versioned unit course lists: a unit's whole group of rows is replaced
    when the multiset of its (title, course object) rows changes.

    The raw rows are reduced once to copies of each distinct received row
    (with its fingerprint); ``cut(name, df)``, when given, writes that
    reduction so the comparison steps read it instead of parsing again.
    """
    recs = unit_course_records(raw_units)
    # rows are reduced first and filtered after: a filter on an aggregated
    # flag stays above the aggregate, so each row's text is parsed once
    copies = (
        _fingerprint(unit_course_parsed(raw_units))
        .groupBy("fak_id", "load", "fak_title", "wp_list")
        .agg(
            F.max("_ok").alias("_ok"),
            F.first("_wp_h1").alias("_wp_h1"),
            F.first("_wp_h2").alias("_wp_h2"),
            F.count(F.lit(1)).alias("_copies"),
            F.max("load_ts").alias("_ts"),
        )
        .where("_ok")
        .drop("_ok")
    )
    if cut is not None:
        copies = cut("unit_course_copies", copies)
    opened = group_versions_from_loads(copies, "fak_id", "load", UNIT_MEMBERS, weight="_copies")
    starts = copies.groupBy("fak_id", "load").agg(F.max("_ts").alias("valid_from"))
    rows = (
        copies.join(opened, ["fak_id", "load"])
        .join(starts, ["fak_id", "load"])
        .select(
            "fak_id",
            "fak_title",
            F.explode(F.array_repeat(F.col("wp_list"), F.col("_copies").cast("int"))).alias("wp_list"),
            "valid_from",
            "is_current",
        )
    )
    return Staged(rows, recs.quarantine)


def unit_course_checked(raw_units: DataFrame) -> DataFrame:
    """Unit-course rows with ``_ok`` (``wp_list`` is a JSON object) and the
    fingerprint of the object; rows that have them are returned as they are."""
    if "_ok" in raw_units.columns:
        return raw_units
    return _fingerprint(unit_course_parsed(raw_units)).drop("_wp_n", "load")


def unit_course_rejects(raw_units: DataFrame) -> DataFrame:
    """Unit-course rows whose ``wp_list`` is no JSON object, with the reason."""
    bad = unit_course_checked(raw_units).where(~F.col("_ok")).drop("_ok", *UNIT_MEMBERS[1:])
    return bad.withColumn("reason", F.lit("wp_list not a JSON object"))


def merge_unit_courses(target: DataFrame | None, load_rows: DataFrame) -> DataFrame:
    """Next state of the unit-course table after one load's rows."""
    good = unit_course_checked(load_rows).where("_ok")
    starts = good.groupBy("fak_id").agg(F.max("load_ts").alias("valid_from"))
    batch = good.join(starts, "fak_id").select(
        "fak_id", "fak_title", "wp_list", "valid_from", *UNIT_MEMBERS[1:]
    )
    if target is None:
        return batch.withColumn("is_current", F.lit(True)).drop(*UNIT_MEMBERS[1:])
    t = _fingerprint(target.withColumn("_wp_n", J.normalized("wp_list"))).drop("_wp_n")
    return scd2_merge_groups(t, batch, "fak_id", UNIT_MEMBERS).drop(*UNIT_MEMBERS[1:])


# ---------------------------------------------------------------- online courses

def listing_records(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records of usable listing pages, and the failed pages with a reason.

    Each element of a usable page's ``results`` becomes one row with
    ``position`` (from 1) and the element as VARIANT ``_rec``.
    """
    c = R.classify(pages, R.PAGE)
    bad = R.failed(c).drop("doc")
    good = R.usable(c).select(
        "run_id",
        "fetched_at",
        "page",
        F.posexplode(J.elements(J.field(F.col("doc"), "$.results"))).alias("_p", "_rec"),
    ).withColumn("position", (F.col("_p") + 1).cast("int")).drop("_p")
    return good, bad


ONLINE_TRACKED = ["title", "institution", "topic_with_online_course"]


def online_course_snapshots(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per load, one record per online-course id (from the page with the
    latest fetched_at, then greater run and page); and the failed pages."""
    recs, bad = listing_records(pages)
    r = F.col("_rec")
    snap = recs.select(
        J.integer_field(r, "$.id").alias("id"),
        J.json_text_field(r, "$.institution").alias("institution"),
        J.text_field(r, "$.title").alias("title"),
        J.json_text_field(r, "$.topic_with_online_course").alias("topic_with_online_course"),
        F.to_json(r).alias("_rec_n"),
        "fetched_at",
        "run_id",
        "page",
    ).withColumn("load", F.to_date("fetched_at"))
    snaps = first_per_key(
        snap, ["id", "load"], [desc("fetched_at"), desc("run_id"), desc("page"), desc("_rec_n")]
    )
    return snaps, bad


def stage_online_courses(pages: DataFrame) -> Staged:
    """Versioned online courses tracking title, institution and topics."""
    snaps, bad = online_course_snapshots(pages)
    v = versions_from_loads(snaps, ["id"], "load", ONLINE_TRACKED)
    rows = v.select(
        "id", "institution", "title", "topic_with_online_course",
        F.col("fetched_at").alias("valid_from"), "is_current",
    )
    return Staged(rows, bad)


def merge_online_courses(target: DataFrame | None, load_pages: DataFrame) -> DataFrame:
    """Next state of the online-course table after one load's pages."""
    snaps, _ = online_course_snapshots(load_pages)
    batch = snaps.select(
        "id", "institution", "title", "topic_with_online_course", F.col("fetched_at").alias("valid_from")
    )
    if target is None:
        return batch.withColumn("is_current", F.lit(True))
    return scd2_merge(target, batch, ["id"], ONLINE_TRACKED)


# ---------------------------------------------------------------- assessments

def stage_evaluation_tools(raw_assessments: DataFrame) -> DataFrame:
    """Latest received row of every assessment id (whole-row replacement)."""
    latest = first_per_key(
        raw_assessments, ["id"], [desc("load_ts"), desc("page"), desc("name")]
    )
    return latest.drop("load_ts", "page")


# ---------------------------------------------------------------- per-key responses

def plan_detail_records(responses: DataFrame, min_id: int = 7290) -> Staged:
    """Plan details of usable responses with key above ``min_id``, and the failed ones."""
    c = R.classify(responses.where(F.col("key") > min_id), R.PER_KEY)
    bad = R.failed(c).drop("doc")
    d = F.col("doc")
    snap = R.usable(c).select(
        J.integer_field(d, "$.id").alias("id"),
        J.typed_field(d, "$.ap_isu_id", "bigint").alias("ap_isu_id"),
        J.text_field(d, "$.on_check").alias("on_check"),
        J.typed_field(d, "$.laboriousness", "int").alias("laboriousness"),
        J.json_text_field(d, "$.academic_plan_in_field_of_study").alias(AP),
        "fetched_at",
        "body",
    )
    return Staged(snap.withColumn("load", F.to_date("fetched_at")), bad)


def stage_plan_details(responses: DataFrame, min_id: int = 7290) -> Staged:
    """Versioned plan details: external id, approval status, workload and plan array."""
    recs = plan_detail_records(responses, min_id)
    snaps = first_per_key(recs.rows, ["id", "load"], [desc("fetched_at"), desc("body")])
    v = versions_from_loads(snaps, ["id"], "load", ["ap_isu_id", "on_check", "laboriousness", AP])
    rows = v.select(
        "id", "ap_isu_id", "on_check", "laboriousness", AP,
        F.col("fetched_at").alias("valid_from"), "is_current",
    )
    return Staged(rows, recs.quarantine)


COURSE_DETAIL_TEXT = ["discipline_code", "title", "description"]
COURSE_DETAIL_JSON = [
    "structural_unit",
    "prerequisites",
    "discipline_sections",
    "bibliographic_reference",
    "outcomes",
    "certification_evaluation_tools",
]


def classify_course_details(responses: DataFrame) -> DataFrame:
    """Course-detail responses with their parsed ``doc``, ``_code`` and a
    ``reason``; a usable response whose discipline code is longer than the
    table allows is refused."""
    c = R.classify(responses, R.PER_KEY)
    parsed = c.withColumn("_code", J.text_field(F.col("doc"), "$.discipline_code"))
    return parsed.withColumn(
        "reason",
        F.when(
            (F.col("reason") == "ok") & (F.char_length("_code") > 20),
            F.lit("discipline_code longer than 20"),
        ).otherwise(F.col("reason")),
    )


def stage_course_details(responses: DataFrame) -> Staged:
    """Course-detail table from the latest usable response per course id."""
    d = F.col("doc")
    parsed = classify_course_details(responses)
    bad = R.failed(parsed).drop("doc", "_code")
    good = R.usable(parsed).select(
        J.integer_field(d, "$.id").alias("id"),
        F.col("_code").alias("discipline_code"),
        J.text_field(d, "$.title").alias("title"),
        J.text_field(d, "$.description").alias("description"),
        *[J.json_text_field(d, f"$.{f}").alias(f) for f in COURSE_DETAIL_JSON],
        J.text_field(d, "$.expertise_status").alias("expertise_status"),
        "fetched_at",
        "key",
    )
    latest = first_per_key(good, ["id"], [desc("fetched_at"), desc("key")])
    cols = ["id", "discipline_code", "title", "description", *COURSE_DETAIL_JSON, "expertise_status"]
    return Staged(latest.select(*cols), bad)


def stage_markup(responses: DataFrame) -> Staged:
    """Markup (prerequisites and outcomes) per course id from its latest usable response."""
    c = R.classify(responses, R.PER_KEY)
    d = F.col("doc")
    good = R.usable(c).select(
        J.integer_field(d, "$.id").alias("id"),
        J.text_field(d, "$.title").alias("title"),
        J.typed_field(d, "$.discipline_code", "bigint").alias("discipline_code"),
        J.json_text_field(d, "$.prerequisites").alias("prerequisites"),
        J.json_text_field(d, "$.outcomes").alias("outcomes"),
        "fetched_at",
        "key",
    )
    latest = first_per_key(good, ["id"], [desc("fetched_at"), desc("key")])
    return Staged(
        latest.select("id", "title", "discipline_code", "prerequisites", "outcomes"),
        R.failed(c).drop("doc"),
    )


# ---------------------------------------------------------------- plan description files

DESCRIPTION_TEXT = [
    "plan_type", "direction_id", "ns_id", "direction_code", "direction_name",
    "edu_program_id", "edu_program_name", "faculty_id", "faculty_name",
    "training_period", "university_partner", "up_country", "lang",
]
DESCRIPTION_TEXT_TAIL = ["total_intensity", "ognp_id", "ognp_name", "selection_year"]
DESCRIPTION_COLUMNS = ["id", *DESCRIPTION_TEXT, "military_department", *DESCRIPTION_TEXT_TAIL]

FILE_NAME = r"^([0-9]+)(_old)?\.json$"


def plan_file_index(files: DataFrame) -> DataFrame:
    """Files named ``N.json`` or ``N_old.json``, with ``ap_isu_id`` N and ``is_old``."""
    n = F.regexp_extract("file_name", FILE_NAME, 1)
    return (
        files.where(F.col("file_name").rlike(FILE_NAME))
        .withColumn("ap_isu_id", n.try_cast("bigint"))
        .withColumn("is_old", F.regexp_extract("file_name", FILE_NAME, 2) == "_old")
        .where(F.col("ap_isu_id").isNotNull())
    )


def requested_plan_ids(raw_docs: DataFrame) -> DataFrame:
    """Distinct integer external plan ids in valid plan arrays of any document row."""
    ok = raw_docs.where(F.col(AP).isNotNull() & ~J.is_malformed(AP))
    return plan_entries(ok).where(F.col("ap_isu_id").isNotNull()).select("ap_isu_id").distinct()


def pick_files(files: DataFrame, ids: DataFrame) -> DataFrame:
    """For each id in ``ids``: the chosen file (old export first), or NULL.

    One row per requested id with ``file_name``, ``modified_at``, ``content``
    (NULL when no file exists).
    """
    idx = plan_file_index(files).join(ids, "ap_isu_id", "left_semi")
    chosen = first_per_key(idx, ["ap_isu_id"], [desc("is_old")])
    return ids.join(chosen.drop("is_old"), "ap_isu_id", "left")


def description_records(chosen: DataFrame, with_blocks: bool) -> tuple[DataFrame, DataFrame]:
    """Records of chosen plan files, and unparsable files with a reason."""
    doc = J.parse("content")
    c = chosen.where(F.col("content").isNotNull()).withColumn("_doc", doc)
    ok = J.is_object(F.col("_doc")) & J.is_array(J.field(F.col("_doc"), "$.result"))
    bad = c.where(~ok).select(
        "ap_isu_id", "file_name", "modified_at",
        F.when(F.col("_doc").isNull(), F.lit("not_json")).otherwise(F.lit("no result array")).alias("reason"),
    )
    recs = c.where(ok).select(
        "file_name",
        "modified_at",
        F.posexplode(J.elements(J.field(F.col("_doc"), "$.result"))).alias("_pos", "_r"),
    )
    r = F.col("_r")
    cols = [
        J.integer_field(r, "$.id").alias("id"),
        *[J.text_field(r, f"$.{f}").alias(f) for f in DESCRIPTION_TEXT],
        J.typed_field(r, "$.military_department", "boolean").alias("military_department"),
        *[J.text_field(r, f"$.{f}").alias(f) for f in DESCRIPTION_TEXT_TAIL],
    ]
    if with_blocks:
        cols.append(J.json_text_field(r, "$.disciplines_blocks").alias("disciplines_blocks"))
    out = recs.where(J.is_object(r)).select("file_name", "modified_at", "_pos", *cols)
    return out, bad


def latest_descriptions(recs: DataFrame) -> DataFrame:
    """One description per record id: that of the newest file, and of its
    later element; records without an id are all kept."""
    keyed = first_per_key(
        recs.where(F.col("id").isNotNull()),
        ["id"],
        [desc("modified_at"), desc("file_name"), desc("_pos")],
    )
    return keyed.unionByName(recs.where(F.col("id").isNull())).select(*DESCRIPTION_COLUMNS)


def stage_plan_descriptions(files: DataFrame, raw_docs: DataFrame) -> Staged:
    """Plan descriptions for every external plan id named in plan documents,
    from the old export when present, upserted by record id."""
    chosen = pick_files(files, requested_plan_ids(raw_docs))
    recs, bad = description_records(chosen, with_blocks=False)
    return Staged(latest_descriptions(recs), bad)


def stage_plan_blocks(
    files: DataFrame, plan_ids: DataFrame | None = None, target: DataFrame | None = None
) -> Staged:
    """Discipline blocks with the plan fields for the chosen plans.

    ``plan_ids`` (column ``ap_isu_id``) defaults to every plan that has a
    description file. Returns only rows not already in ``target``, comparing
    all columns (blocks as JSON values), so appending them is idempotent.
    """
    if plan_ids is None:
        plan_ids = plan_file_index(files).select("ap_isu_id").distinct()
    chosen = pick_files(files, plan_ids)
    recs, bad = description_records(chosen, with_blocks=True)
    cols = [*DESCRIPTION_COLUMNS, "disciplines_blocks"]
    rows = append_new_rows(target, recs.select(*cols), cols)
    return Staged(rows, bad)


def eligible_by_year_plans(
    raw_docs: DataFrame, descriptions: DataFrame, max_id: int = 7256
) -> DataFrame:
    """Document ids below ``max_id`` naming a two-year plan with intake after
    2020 or a four-year plan with intake after 2018 (text comparison)."""
    recs = plan_doc_records(raw_docs).rows.where(F.col("id") < max_id)
    entries = plan_entries(recs, ["id"]).where(F.col("ap_isu_id").isNotNull())
    tp, sy = F.col("training_period"), F.col("selection_year")
    fits = ((tp == "2") & (sy > F.lit("2020"))) | ((tp == "4") & (sy > F.lit("2018")))
    good_desc = descriptions.where(fits).select(F.col("id").alias("ap_isu_id"))
    return entries.join(good_desc, "ap_isu_id", "left_semi").select("id").distinct()


def stage_courses_by_year(
    responses: DataFrame,
    raw_docs: DataFrame,
    files: DataFrame,
    max_id: int = 7256,
    target: DataFrame | None = None,
) -> Staged:
    """Study-year course lists of eligible plan documents, one row per course
    element, appended only when not already staged."""
    desc_rows = stage_plan_descriptions(files, raw_docs).rows
    eligible = eligible_by_year_plans(raw_docs, desc_rows, max_id)
    c = R.classify(responses, R.OBJECT)
    bad = R.failed(c).drop("doc")
    d = F.col("doc")
    good = R.usable(c).join(eligible.withColumnRenamed("id", "key"), "key", "left_semi")
    rows = good.select(
        J.integer_field(d, "$.id").alias("id"),
        J.typed_field(d, "$.ap_isu_id", "bigint").alias("ap_isu_id"),
        J.text_field(d, "$.title").alias("title"),
        F.explode(J.elements(J.field(d, "$.work_programs"))).alias("_w"),
    ).select("id", "ap_isu_id", "title", F.to_json("_w").alias("work_programs"))
    cols = ["id", "ap_isu_id", "title", "work_programs"]
    return Staged(append_new_rows(target, rows, cols), bad)


def latest_logged_changes(log: DataFrame) -> DataFrame:
    """The latest row of each course in a change log (ties toward the
    greater tracked values), which is all a new load is compared with."""
    return first_per_key(log, ["id"], [desc("update_ts"), *[desc(c) for c in CHANGE_TRACKED]])


def course_changes_to_append(log: DataFrame | None, load_rows: DataFrame) -> DataFrame:
    """Change-log rows one load adds: states new or different from each
    course's latest logged row. Reprocessing a load adds nothing."""
    snaps = course_change_snapshots(load_rows).select(*CHANGE_COLUMNS)
    if log is None:
        return snaps
    return append_changes(log, snaps, ["id"], CHANGE_TRACKED, "update_ts")
