"""Incremental, restarted and streamed runs equal the bulk results."""

import os
import tempfile
import time

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from stratum.plans import jobs as Jb
from stratum.sources.fetch import HttpTransport, fetch_by_key, replay_by_key
from stratum.warehouse import queries as Q
from stratum.warehouse import staging as S
from stratum.warehouse.schemas import RAW_TABLES, raw

SF = "sf0.001"


def same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def scratch():
    return tempfile.mkdtemp(prefix="stratum-test-")


def split_by_load(spark, folder, name, ts, pieces=2):
    """Write ``name`` as several files, load by load, rows shuffled inside a load."""
    out = scratch()
    df = raw(spark, folder, name)
    for i, d in enumerate(Jb.load_dates(df, ts)):
        part = df.where(F.to_date(ts) == F.lit(d)).orderBy(F.rand(seed=i))
        part.repartition(pieces).write.parquet(f"{out}/load{i:03d}")
        for sub in sorted(os.listdir(f"{out}/load{i:03d}")):
            if sub.endswith(".parquet"):
                os.rename(f"{out}/load{i:03d}/{sub}", f"{out}/{i:03d}-{sub}")
        time.sleep(0.05)
    return out


def test_restarted_load_equals_bulk(spark):
    folder = data_dir(SF)
    got = Jb.restart_plan_document_load(spark, folder, scratch(), stop_after=2)
    same(got, S.stage_plan_documents(raw(spark, folder, "plan_docs")).rows)


def test_incremental_unit_courses_equal_bulk(spark):
    folder = data_dir(SF)
    got = Jb.run_versioned_load(spark, folder, scratch(), Jb.UNIT_COURSES)
    same(got, S.stage_unit_courses(raw(spark, folder, "unit_courses")).rows)


def test_new_input_of_any_table_changes_the_marker(spark):
    folder, changed = data_dir(SF), scratch()
    for name in RAW_TABLES:
        rows = raw(spark, folder, name)
        rows = rows.limit(rows.count() - 1) if name == "plan_detail_responses" else rows
        rows.write.parquet(f"{changed}/{name}.parquet")
    assert Jb.input_marker(spark, folder, 1) == Jb.input_marker(spark, folder, 1) != Jb.input_marker(spark, changed, 1)


def test_daily_refresh_resumes_after_stop(spark):
    folder = data_dir(SF)
    root = scratch()
    with pytest.raises(Jb.StopAfter):
        Jb.daily_warehouse_refresh(spark, folder, root, stop_before="mart_courses")
    out = {r["table"]: r["rows"] for r in Jb.daily_warehouse_refresh(spark, folder, root).collect()}
    assert out["mart_courses"] == Q.mart_courses(spark, folder).count()
    assert out["plan_approval_report"] == Q.plan_approval_report(spark, folder).count()


def test_fetch_by_key_with_fake_transport(spark):
    class FakeApi:
        """An in-process stand-in for the plan API, made up for the test
        (defined here so that executors receive it by value)."""

        def get(self, key):
            if key % 3 == 0:
                return 404, '{"detail": "Not found."}'
            return 200, '{"id": %d, "ap_isu_id": %d}' % (key, key + 1)

    keys = spark.createDataFrame([(k,) for k in [1, 2, 3, 3, None, 6]], "key bigint")
    got = {r.key: (r.status, r.body) for r in fetch_by_key(keys, FakeApi(), partitions=3).collect()}
    assert set(got) == {1, 2, 3, 6}
    assert got[3][0] == 404 and got[2] == (200, '{"id": 2, "ap_isu_id": 3}')


def test_http_transport_reports_failed_request():
    assert HttpTransport("http://127.0.0.1:9/{key}", timeout=0.5).get(1) == (None, None)


def test_replay_by_key_marks_unfetched_keys(spark):
    log = spark.createDataFrame(
        [(1, None, 500, "x"), (1, None, 200, "{}")], "key bigint, fetched_at timestamp_ntz, status int, body string"
    )
    keys = spark.createDataFrame([(1,), (2,)], "key bigint")
    got = {r.key: r.status for r in replay_by_key(keys, log).collect()}
    assert got == {1: 500, 2: None}  # equal times: the greater status wins
