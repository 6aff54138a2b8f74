"""Fetching listings, reading folders and nested documents, prerequisites, audits and slices, on hand-worked rows."""

import json
import os
import re
import tempfile

from conftest import data_dir
from pyspark.sql import functions as F
from raw_tables import at, plan_doc, plan_file, raw_folder, unit_course

from stratum.plans.jobs import load_dates
from stratum.sources import pages
from stratum.sources.folders import read_text_folder
from stratum.warehouse import audits, prerequisites, reports
from stratum.warehouse import queries as Q
from stratum.warehouse.schemas import RAW_TABLES, raw


def tuples(df):
    return sorted(map(tuple, df.collect()), key=str)


def landing(spark):
    folder = tempfile.mkdtemp(prefix="stratum-test-")

    def land(name, df):
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    return land


def page(count, records):
    return json.dumps({"count": count, "results": [{"id": i} for i in range(records)]})


def test_every_promised_page_is_requested(spark):
    def logged(run, number, status, body, hour=1):
        return (run, at(2, hour), number, status, body)

    log = spark.createDataFrame([
        logged(1, 1, 500, None), logged(1, 1, 200, page(25, 10), 2),  # the later answer counts
        logged(1, 2, 502, None), logged(1, 3, 200, page(25, 5)), logged(1, 4, 404, "{}"),  # page 4 is never asked for
        logged(2, 1, 200, page(10, 10)),  # ten records promise a second page; nobody logged it
        logged(3, 1, 200, "[1]"), logged(3, 2, 200, page(9, 9)),  # nothing follows a failed first page
    ], RAW_TABLES["online_course_pages"])
    found = pages.fetch_paged_listing(log.select("run_id"), pages.replayed(log), landing(spark))
    assert tuples(found) == [
        (1, 1, 200, page(25, 10), 10), (1, 2, 502, None, None), (1, 3, 200, page(25, 5), 5),
        (2, 1, 200, page(10, 10), 10), (2, 2, 404, None, None), (3, 1, 200, "[1]", None),
    ]
    assert tuples(pages.failed_pages(found).select("run_id", "page", "reason")) == [
        (1, 2, "request_failed"), (2, 2, "request_failed"), (3, 1, "no_id"),
    ]


def test_pages_are_requested_on_executors(spark):
    class FakeListing:
        """Answers like an API with 21 records, without a network."""

        def get(self, number):
            return (200, '{"count": 21, "results": [%s]}' % ", ".join(["{}"] * (10 if number < 3 else 1)))

    runs = spark.createDataFrame([(1,), (2,)], "run_id bigint")
    found = pages.fetch_paged_listing(runs, pages.called(FakeListing(), partitions=2), landing(spark))
    assert tuples(found.select("run_id", "page", "status", "records")) == [
        (run, number, 200, records) for run in (1, 2) for number, records in ((1, 10), (2, 10), (3, 1))
    ]


def test_a_folder_is_read_whole_whatever_the_names(spark):
    folder = tempfile.mkdtemp(prefix="stratum-test-")
    texts = {"_a.json": "", ".b": "x", "%20 ж.json": "﻿{}\r\n\r  ", "c=1": "not json", "d.gz": "not packed", "a\nb": "line"}
    for name, text in texts.items():
        with open(os.path.join(folder, name), "wb") as file:
            file.write(text.encode())
    os.mkdir(os.path.join(folder, "deeper"))
    for path in (folder, f"file://{folder}"):
        found = read_text_folder(spark, path, files_per_task=2)
        assert dict(tuples(found.select("file_name", "content"))) == texts
    assert found.where("modified_at is null").isEmpty() and read_text_folder(spark, f"{folder}/deeper").isEmpty()


def markup(spark, *rows):
    """Rows of (id, code, items required, items taught); text stands for itself."""
    def items(value):
        return json.dumps([{"id": i, "name": f"item {i}"} for i in value]) if isinstance(value, list) else value

    return spark.createDataFrame([(i, c, items(p), items(o)) for i, c, p, o in rows], "id bigint, discipline_code bigint, prerequisites string, outcomes string")


def test_courses_come_after_what_they_require(spark):
    chain = [(i, i, [i - 1], [i]) for i in range(101, 110)]  # ten stages, one after another
    table = markup(
        spark, (100, 100, None, [100]), *chain,
        (1, 1, [2, 100], [1]), (2, 2, [1], [2]),  # wait for each other
        (3, 3, [3], [3]),  # only it teaches what it requires
        (4, 4, [999, 998, 105], "no array"), (5, 5, "7", []), (6, 6, [105, 100], []), (7, 7, '[{"id": "x"}, 5]', None),
    )
    stages = {r["id"]: (r["stage"], r["missing_items"]) for r in prerequisites.earliest_course_stage(table, landing(spark)).collect()}
    assert stages == {i: (i - 99, 0) for i in range(100, 110)} | {
        1: (None, 1), 2: (None, 1), 3: (None, 1), 4: (None, 2), 5: (1, 0), 6: (7, 0), 7: (1, 0),
    }
    assert prerequisites.earliest_course_stage(table.limit(0), landing(spark)).count() == 0


def test_teaching_in_the_same_semester_is_too_late(spark):
    def plan(*courses):
        return json.dumps({"id": 1, "work_programs": [{"discipline_code": c, "semester": s} for c, s in courses]})

    responses = [
        (1, at(2), 200, plan(("30", 1))), (1, at(3), 200, plan(("10", 1), ("20", 2), (30, 2), ("30", 4), ("40", 3), ("x", 1), ("50", None))),
        (1, at(4), 500, plan(("30", 1))), (2, at(2), 200, "[]"),
    ]
    table = markup(spark, (1, 10, [], [1]), (2, 20, [1, 2], [2]), (3, 30, [2, 3], []), (4, 40, [2], [3]), (5, 20, [4], [5]))
    found = prerequisites.unmet_prerequisites(spark.createDataFrame(responses, RAW_TABLES["by_year_responses"]), table)
    assert tuples(found) == [
        (1, 20, 2, 2, "item 2", 2), (1, 20, 2, 4, "item 4", None), (1, 30, 2, 2, "item 2", 2), (1, 30, 2, 3, "item 3", 3),
    ]


def test_every_received_record_has_one_fate(spark):
    doc = plan_doc(2, 1, plans=[1])
    folder = raw_folder(spark, plan_docs=[
        doc, doc, plan_doc(2, 2, wp_in_academic_plan="[{"), plan_doc(3, 1, plans=[1]), plan_doc(3, 2, plans=[2]),
        plan_doc(4, 1, plans=[3], load_ts=at(4, 2)), plan_doc(4, 1, plans=[1]),
    ])
    found = tuples(Q.load_audit(spark, folder))
    assert found == [
        ("plan_docs", at(2).date(), 3, 1, 1, 0, 1), ("plan_docs", at(3).date(), 2, 0, 0, 1, 1), ("plan_docs", at(4).date(), 2, 0, 1, 0, 1),
    ]


def test_audit_adds_up_on_dirty_tables(spark):
    folder = data_dir("odd")
    audit = Q.load_audit(spark, folder).toPandas()
    assert (audit["received"] == audit[["quarantined", "superseded", "unchanged", "opened"]].sum(axis=1)).all() and (audit["quarantined"] >= 0).all()
    opened = audit.groupby("source")["opened"].sum().to_dict()
    assert opened == {"plan_docs": Q.stage_plan_documents(spark, folder).count(), "practices": Q.stage_practices(spark, folder).count(),
                      "plan_detail_responses": Q.stage_plan_details(spark, folder).count()}
    assert len(audit) == 3 * len(load_dates(raw(spark, folder, "plan_docs"), "load_ts"))


def test_links_that_point_nowhere(spark):
    left = spark.createDataFrame([(1,), (1,), (2,), (3,), (3,), (None,)], "a int")
    right = spark.createDataFrame([(1,), (1,), (None,)], "b int")
    assert tuples(audits.check_link("l", left, "a", right, "b")) == [("l", 6, 1, 3, 2)]
    assert tuples(audits.check_link("l", left.limit(0), "a", right, "b")) == [("l", 0, 0, 0, 0)]


def detail(day, id, app, on_check, credits, *plans):
    body = {"id": id, "ap_isu_id": app, "on_check": on_check, "laboriousness": credits,
            "academic_plan_in_field_of_study": [{"ap_isu_id": app, "year": y, "qualification": q} for y, q in plans]}
    return {"key": id, "fetched_at": at(day), "status": 200, "body": json.dumps(body)}


def test_all_slices_have_all_four_figures(spark):
    same_name = {"first_name": "Ann", "last_name": "Lee"}
    courses = [{"id": 1, "discipline_code": "1", "status": "AC", "description": " "}, {"id": 2, "discipline_code": "2", "status": "EX", "description": ""}]
    by_year = {"id": 9001, "ap_isu_id": 20, "work_programs": [{"id": 2, "year": "2023/2024"}, {"id": 2, "year": "2023/2024"}, {"id": 77, "year": "1999"}]}
    folder = raw_folder(
        spark,
        plan_docs=[plan_doc(2, 9001, plans=[20, 20], courses=courses), plan_doc(2, 9002, plans=[30], courses=courses[:1])],
        unit_courses=[unit_course(2, 7, "U", 1, [{"id": 4} | same_name]), unit_course(2, 8, "V", 2, [{"id": 5} | same_name])],
        plan_detail_responses=[
            detail(2, 9001, 20, "verified", 240, (2023, "bachelor"), (2024, "master")), detail(2, 9002, 30, "in_work", 120, (2023, "master")),
        ],
        by_year_responses=[{"key": 9001, "fetched_at": at(2), "status": 200, "body": json.dumps(by_year)}],
        plan_files=[plan_file(20, faculty_name="F"), plan_file(30, faculty_name="G")],
    )
    both = (2, 0.5, 0.5)  # courses 1 and 2: one approved, one described
    assert tuples(Q.kpis_by_slice(spark, folder)) == sorted([
        ("programme_year", "20/2023", 1, 1.0, 0.0, *both), ("programme_year", "20/2024", 1, 1.0, 1.0, *both),
        ("programme_year", "30/2023", 1, 0.0, 0.0, 1, 1.0, 1.0),
        ("level", "bachelor", 1, 1.0, 0.0, *both), ("level", "master", 2, 0.5, 0.5, *both),
        ("programme_unit", "F", 2, 1.0, 0.5, *both), ("programme_unit", "G", 1, 0.0, 0.0, 1, 1.0, 1.0),
        ("course_unit", "7", 3, 2 / 3, 1 / 3, 1, 1.0, 1.0), ("course_unit", "8", 2, 1.0, 0.5, 1, 0.0, 0.0),
        ("editor", "4", 3, 2 / 3, 1 / 3, 1, 1.0, 1.0), ("editor", "5", 2, 1.0, 0.5, 1, 0.0, 0.0),
        ("study_year", "2023/2024", 2, 1.0, 0.5, 1, 0.0, 0.0), ("study_year", "1999", 2, 1.0, 0.5, 0, None, None),
    ], key=str)


def test_approval_report_names_editors_of_listed_courses_only(spark):
    plans = spark.createDataFrame([(1, "verified", 240, 2023, "bachelor"), (2, None, 240, 2023, "bachelor")], "app_isu_id bigint, on_check string, laboriousness int, year int, qualification string")
    courses = spark.createDataFrame([(1, 7, "U")], "wp_id bigint, unit_id bigint, unit_title string")
    editors = spark.createDataFrame([(1, "B b"), (1, "A a"), (2, "C c")], "wp_id bigint, editor_name string")
    assert tuples(reports.plan_approval_report(plans, courses, editors)) == [
        (2023, "bachelor", 1, "U", "U", 1, "A a, B b"), (2023, "bachelor", 2, None, None, 0, None),
    ]
