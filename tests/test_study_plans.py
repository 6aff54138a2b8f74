"""Plan disciplines and revisions, yearly figures, the course catalogue, mart changes and exports, on hand-worked rows."""

import datetime as dt
import json
import tempfile

from conftest import data_dir
from pyspark.sql import functions as F
from raw_tables import at, plan_doc, raw_folder, unit_course

from stratum.plans.mart_changes import course_mart_changes, replayed
from stratum.warehouse import study_plans
from stratum.warehouse import queries as Q


def tuples(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_disciplines_keep_their_places_and_odd_credits(spark):
    module = {"name": "m", "change_blocks_of_work_programs_in_modules": [
        {"code": 7, "credit_units": [0, "2", 1.5, None]}, {"code": "8"}, {"credit_units": []}]}
    blocks = [{"name": "empty"}, {"modules_in_discipline_block": [{"name": "none"}, module]}]
    staged = spark.createDataFrame([(1, json.dumps(blocks)), (2, "[]"), (3, None), (4, "{}")], "id bigint, disciplines_blocks string")
    place = (1, 2, None, 2, "m")
    assert tuples(study_plans.build_plan_disciplines(staged)) == sorted([
        (*place, 1, "7", 1, 0.0), (*place, 1, "7", 2, None), (*place, 1, "7", 3, 1.5), (*place, 1, "7", 4, None),
        (*place, 2, "8", None, None), (*place, 3, None, None, None),
    ], key=str)


def test_revisions_ignore_order_repeats_and_missing_fields(spark):
    a, b = {"id": 1, "title": "a"}, {"id": 2, "title": "b"}
    versions = [
        (1, at(2), json.dumps([a, b])),
        (1, at(3), json.dumps([b, a | {"status": None}, b])),  # the same courses
        (1, at(4), json.dumps([a | {"title": "a "}, {"id": 3}])),
        (1, at(5), None),
        (1, at(6), json.dumps([{"id": 3}])),
        (2, at(2), json.dumps([a])),
    ]
    docs = spark.createDataFrame(versions, "id bigint, valid_from timestamp_ntz, wp_in_academic_plan string")
    assert tuples(study_plans.plan_course_revisions(docs)) == sorted([
        (1, at(4), 1, "edited"), (1, at(4), 2, "removed"), (1, at(4), 3, "added"),
        (1, at(5), 1, "removed"), (1, at(5), 3, "removed"), (1, at(6), 3, "added"),
    ], key=str)


def test_a_year_without_plans_has_a_row(spark):
    plans = spark.createDataFrame(
        [(1, "verified", 240, 2023, "bachelor"), (1, "verified", 240, 2023, "bachelor"), (2, None, None, 2023, "master")],
        "app_isu_id bigint, on_check string, laboriousness int, year int, qualification string")
    bridge = spark.createDataFrame([(5, 1), (5, 2), (6, 1), (7, 1), (None, 1), (8, 9)], "wp_id bigint, up_id bigint")
    states = spark.createDataFrame([(5, "AC", " "), (6, "ac", ""), (8, "AC", "x")], "id bigint, status string, description string")
    found = tuples(study_plans.intake_year_scorecard(plans, bridge, states, (2024, 2023, 2023)))
    assert found == [(2023, 3, 2 / 3, 1, 1 / 3, 3, 1 / 3, 1 / 3), (2024, 0, None, 0, None, 0, None, None)]


def test_later_loads_do_not_change_a_day(spark):
    def details(*rows):
        return [(1, 10, check, 240, json.dumps([{"year": 2023, "qualification": "bachelor"}] * n), at(day)) for day, check, n in rows]

    schema = "id bigint, ap_isu_id bigint, on_check string, laboriousness int, academic_plan_in_field_of_study string, valid_from timestamp_ntz"
    versions = spark.createDataFrame(details((2, "in_work", 1), (4, "verified", 2), (5, "verified", 0)), schema)
    changes = spark.createDataFrame(
        [(1, "RE", "x", at(3)), (1, "AC", "", at(4)), (2, None, None, at(4))], "id bigint, status string, description string, update_ts timestamp_ntz")
    days = spark.createDataFrame([(dt.date(2024, 9, d),) for d in (1, 2, 3, 4, 5, 5)] + [(None,)], "day date")
    figures = {r[0].day: tuple(r[1:]) for r in study_plans.dashboard_history(versions, changes, days, (2023,)).collect()}
    assert figures == {
        1: (0, None, None, 0, None, None), 2: (1, 0.0, 0.0, 0, None, None), 3: (1, 0.0, 0.0, 1, 0.0, 1.0),
        4: (2, 1.0, 0.0, 2, 0.5, 0.0), 5: (0, None, None, 2, 0.5, 0.0),
    }


def test_last_day_agrees_with_todays_scorecard(spark):
    folder = data_dir("sf0.01")
    last = Q.dashboard_history(spark, folder).orderBy(F.desc("day")).first()
    today = Q.intake_year_scorecard(spark, folder).agg(F.sum("plans"), F.sum("wrong_workloads")).first()
    assert last["plans"] == today[0] and round(last["wrong_workload_share"] * last["plans"]) == today[1]
    assert last["courses"] == Q.latest_course_state(spark, folder).count()


def test_mart_changes_replay_to_the_mart(spark):
    def course(id, status):
        return {"id": id, "discipline_code": str(id), "status": status}

    folder = raw_folder(
        spark,
        plan_docs=[
            plan_doc(2, 1, [10], [course(1, "AC"), course(2, "AC")]), plan_doc(3, 1, [10], [course(1, "RE")]),
            plan_doc(4, 1, [10], [course(1, "RE")]), plan_doc(5, 1, [10], [course(1, "RE"), course(2, "AC")]),
        ],
        unit_courses=[unit_course(day, 7, "unit", 1) for day in (2, 3, 4, 5)],
    )
    store = tempfile.mkdtemp(prefix="stratum-test-")
    found = course_mart_changes(spark, folder, store)
    assert tuples(found.select(F.dayofmonth("load_day"), "wp_id", "change")) == [
        (2, 1, "added"), (2, 2, "added"), (3, 1, "changed"), (3, 2, "removed"), (5, 2, "added"),
    ]
    mart = Q.mart_courses(spark, folder)
    assert tuples(replayed(found).select(*mart.columns)) == tuples(mart)
    assert tuples(course_mart_changes(spark, folder, store)) == tuples(found)  # nothing is appended twice
