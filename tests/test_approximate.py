"""Jobs without an exact statement, checked against brute-force versions."""

import math

from conftest import data_dir
from pyspark.sql import functions as F

from stratum.plans import jobs as Jb
from stratum.warehouse import detail as D
from stratum.warehouse import queries as Q
from stratum.warehouse import staging as S
from stratum.warehouse.model import Warehouse
from stratum.warehouse.schemas import raw

SF = "sf0.01"


def test_approx_distinct_courses_within_five_percent(spark):
    folder = data_dir(SF)
    got = {r.fak_id: r.approx_courses for r in Q.approx_distinct_courses_by_unit(spark, folder).collect()}
    objs = D.unit_course_objects(raw(spark, folder, "unit_courses")).where(F.col("wp_id").isNotNull())
    exact = {r.fak_id: r.n for r in objs.groupBy("fak_id").agg(F.count_distinct("wp_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n and got[k] >= 1


def test_approx_distinct_ignores_partitioning(spark):
    folder = data_dir(SF)
    a = Q.approx_distinct_courses_by_unit(spark, folder).collect()
    from stratum.warehouse.analysis import approx_distinct_courses_by_unit

    b = approx_distinct_courses_by_unit(raw(spark, folder, "unit_courses").repartition(13)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_description_quantiles_rank_within_tolerance(spark):
    folder = data_dir(SF)
    w = Warehouse(spark, folder)
    got = {r.unit_id: r for r in Q.approx_description_length_quantiles(spark, folder).collect()}
    from stratum.warehouse.analysis import latest_descriptions

    lengths = latest_descriptions(w.courses, prefer_longest=True).select("wp_id", "_len")
    units = w.mart_courses.where("wp_id is not null and unit_id is not null").select("wp_id", "unit_id")
    per_unit = {}
    for r in units.join(lengths, "wp_id", "left").collect():
        per_unit.setdefault(r.unit_id, []).append(r._len or 0)
    assert set(got) == set(per_unit)
    for u, ls in per_unit.items():
        ls.sort()
        n = len(ls)
        assert got[u].courses == n
        for q, v in ((0.5, got[u].p50), (0.9, got[u].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(ls) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_stable_state_ids_equal_one_run_per_load(spark):
    folder = data_dir("sf0.001")
    docs = raw(spark, folder, "plan_docs")
    dim = None
    state = None
    for d in Jb.load_dates(docs, "load_ts"):
        state = S.merge_plan_documents(state, docs.where(F.to_date("load_ts") == F.lit(d)))
        state = spark.createDataFrame(state.collect(), state.schema)
        run = D.build_states(S.course_elements(state.where("is_current"), ["id", "update_ts"])).rows.collect()
        ids = {} if dim is None else {r.state_name: r.id for r in dim}
        top = max(ids.values(), default=0)
        new = sorted(r.state_name for r in run if r.state_name not in ids)
        for i, name in enumerate(new, start=1):
            ids[name] = top + i
        codes = {} if dim is None else {r.state_name: r.cop_state for r in dim}
        codes.update({r.state_name: r.cop_state for r in run})
        dim = [type("R", (), {"state_name": k, "id": v, "cop_state": codes[k]}) for k, v in ids.items()]
    expected = sorted((r.id, r.cop_state, r.state_name) for r in dim)
    got = sorted(tuple(r) for r in Q.stable_state_ids(spark, folder).collect())
    assert got == expected
