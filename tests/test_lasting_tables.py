"""Dimensions that last from load to load, rejected rows, and refreshes that repeat."""

import json
import tempfile

import pytest
from conftest import data_dir
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from raw_tables import at, plan_doc, plan_file, raw_folder, unit_course

from stratum.operators.merge import upsert, upsert_members
from stratum.operators.quality import split_violations
from stratum.plans import dimensions as Dm
from stratum.plans import jobs as Jb
from stratum.warehouse.model import Warehouse


def scratch():
    return tempfile.mkdtemp(prefix="stratum-test-")


def tuples(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_upsert_without_an_order_refuses_conflicts(spark):
    batch = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], "id int, v string")
    assert tuples(upsert(None, batch, ["id"])) == [(1, "a"), (None, "b")]
    with pytest.raises(PySparkException, match="conflicting rows"):
        upsert(None, batch.unionByName(spark.createDataFrame([(1, None)], "id int, v string")), ["id"]).collect()


def test_members_keep_their_ids(spark):
    def load(*rows):
        return spark.createDataFrame(rows, "name string, v int")

    first = upsert_members(None, load(("b", 1), ("c", 1), (None, 9)), "name", F.lit(1))
    second = upsert_members(first, load(("a", 2), ("c", None), ("d", 2)), "name", F.lit(2)).select("name", "id", "v", "added")
    assert tuples(second) == [("a", 3, 2, 2), ("b", 1, 1, 1), ("c", 2, None, 1), ("d", 4, 2, 2)]
    again = upsert_members(second, load(("a", 2), ("c", None), ("d", 2)), "name", F.lit(3))
    assert tuples(again.select("name", "id", "v", "added")) == tuples(second)


def test_dimensions_carried_through_loads(spark):
    person = {"id": 4, "username": "ann"}
    folder = raw_folder(
        spark,
        plan_docs=[
            plan_doc(2, 1, plans=[20], courses=[{"id": 1, "status": "EX"}]),
            plan_doc(3, 1, plans=[20], courses=[{"id": 1, "status": "AC"}]),  # nothing is in review any more
            plan_doc(4, 2, plans=[10, 30], courses=[{"id": 2, "status": "AR"}]),
        ],
        unit_courses=[
            unit_course(2, 7, "old name", 1, [person]),
            unit_course(3, 7, "new name", 1, [{"id": 5, "username": "bob"}]),
        ],
        plan_files=[
            plan_file(20, direction_code="05", direction_name="later in order"),
            plan_file(10, direction_code="03", direction_name="new on the fourth", training_period="2"),
            plan_file(30, direction_code="09", direction_id="99999999999"),  # beyond the column's type
        ],
    )
    root = scratch()
    found = tuples(Dm.upsert_dimensions(spark, folder, root))
    day = {d: at(d).date() for d in (2, 3, 4)}
    assert found == sorted([
        ("directions", "05", 1, "later in order", day[2]),
        ("directions", "03", 2, "new on the fourth", day[4]),
        ("levels", "бакалавриат", 1, "4", day[2]),
        ("levels", "магистратура", 2, "2", day[4]),
        ("editors", "4", 4, "ann", day[2]),
        ("editors", "5", 5, "bob", day[3]),
        ("states", "на экспертизе", 1, "EX", day[2]),
        ("states", "одобрено", 2, "AC", day[3]),
        ("states", "архив", 3, "AR", day[4]),
        ("units", "7", 7, "new name", day[2]),
    ], key=str)
    assert tuples(Dm.upsert_dimensions(spark, folder, root)) == found


@pytest.mark.parametrize("name", [
    "plan_documents", "practices", "unit_courses", "online_courses", "plan_details", "course_details", "markup",
    "plan_descriptions", "courses_by_year", "plan_blocks",
])
def test_staging_jobs_keep_what_they_reject(spark, name):
    from stratum.warehouse import queries as Q

    root = scratch()
    rows = getattr(Q, f"stage_{name}")(spark, data_dir("odd"), store=root)
    w = Warehouse(spark, data_dir("odd"), store=root)
    kept = w.quarantine().groupBy("table").agg(F.count("reason").alias("n"), F.count("*").alias("all")).collect()
    want = getattr(Warehouse(spark, data_dir("odd"), store=None), name).quarantine.count()
    assert rows.count() > 0 and [tuple(r) for r in kept] == ([(name, want, want)] if want else [])


def test_values_beyond_a_column_and_repeated_keys_are_violations(spark):
    rows = spark.createDataFrame([("1", "a"), ("99999999999", "b"), ("x", "c"), ("2", "d"), ("2", "e"), (None, "f"), (None, "g")], "n string, v string")
    ok, bad = split_violations(rows, {"v": 5}, integer_text={"n": "int"}, unique=["n"])
    assert tuples(ok) == [("1", "a"), (None, "f"), (None, "g")]
    assert tuples(bad) == [("2", "d", "repeated n"), ("2", "e", "repeated n"), ("99999999999", "b", "n not integer"), ("x", "c", "n not integer")]


def test_refreshes_repeat_into_the_same_store(spark):
    root, folder = scratch(), data_dir("sf0.001")
    first = tuples(Jb.refresh_detail_layer(spark, folder, root))
    assert tuples(Jb.refresh_detail_layer(spark, folder, root)) == first and len(first) == 11
    marts = tuples(Jb.refresh_marts(spark, folder, root))
    assert tuples(Jb.refresh_marts(spark, folder, root)) == marts == tuples(Jb.refresh_marts(spark, folder))
