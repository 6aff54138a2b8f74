"""Streams read tables that are folders of files, as other jobs do."""

from compare import rows_of_spark
from raw_tables import at, plan_doc, raw_folder, unit_course

from stratum.warehouse import queries as Q


def plan_documents(spark) -> str:
    """Two loads of plan documents, made up for the test, and the units of their courses."""
    course = {"id": 7, "discipline_code": "70", "title": "a", "description": "b", "status": "WK"}
    changed = course | {"status": "AC"}
    docs = [plan_doc(2, 1, [5], [course]), plan_doc(2, 2), plan_doc(3, 1, [5], [changed]), plan_doc(3, 2)]
    return raw_folder(spark, plan_docs=docs, unit_courses=[unit_course(2, 3, "unit", 70)])


def test_stream_approved_course_trend(spark):
    folder = plan_documents(spark)
    bulk = Q.approved_course_trend(spark, folder, "minute")
    assert bulk.count() > 0
    assert rows_of_spark(Q.stream_approved_course_trend(spark, folder)) == rows_of_spark(bulk)


def test_stream_response_failures(spark):
    # answers made up for the test
    answers = [{"key": 1, "fetched_at": at(2), "status": status, "body": '{"id": 1}'} for status in (200, 500)]
    folder = raw_folder(spark, plan_detail_responses=answers, markup_responses=answers[1:])
    found = {(r["source"], r["window_start"]): (r["responses"], r["failed"]) for r in Q.stream_response_failures(spark, folder).collect()}
    assert found == {("plan_detail_responses", at(2)): (2, 1), ("markup_responses", at(2)): (1, 1)}
