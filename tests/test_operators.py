"""Generic operators on small hand-made rows, odd rows included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratum.functions import json as J
from stratum.functions.text import concat_names, extract_code
from stratum.operators.history import (
    append_changes,
    group_versions_from_loads,
    scd2_merge,
    scd2_merge_groups,
    validity_intervals,
    versions_from_loads,
)
from stratum.operators.merge import append_new_rows, dense_sequence, insert_ignore, upsert
from stratum.operators.select import asc, desc, first_per_key
from stratum.warehouse.reports import not_in


def _safe(r):
    return tuple((x is None, x) for x in r)


def rows(df, *cols):
    got = (df.select(*cols) if cols else df).collect()
    return sorted((tuple(r) for r in got), key=_safe)


def test_first_per_key_greatest_wins_null_lowest(spark):
    df = spark.createDataFrame(
        [(1, 5, "a"), (1, 5, None), (1, 3, "z"), (2, None, "b"), (2, None, "c"), (None, 1, "n")],
        "k int, t int, v string",
    )
    got = rows(first_per_key(df, ["k"], [desc("t"), desc("v")]))
    assert got == sorted([(1, 5, "a"), (2, None, "c"), (None, 1, "n")], key=_safe)


def test_first_per_key_ascending_nulls_last_and_mixed(spark):
    df = spark.createDataFrame(
        [(1, None, "b"), (1, "x", "a"), (1, "x", "c"), (2, None, None)], "k int, a string, b string"
    )
    assert rows(first_per_key(df, ["k"], [asc("a"), asc("b")])) == [(1, "x", "a"), (2, None, None)]
    mixed = first_per_key(df, ["k"], [desc("a"), asc("b")])
    assert rows(mixed) == [(1, "x", "a"), (2, None, None)]


def test_first_per_key_hot_key(spark):
    # one key holds most rows; the pick must still be the single greatest row
    data = [(7, i, f"v{i:05d}") for i in range(3000)] + [(k, 1, "x") for k in range(20)]
    df = spark.createDataFrame(data, "k int, t int, v string").repartition(8)
    got = dict((r.k, r.v) for r in first_per_key(df, ["k"], [desc("t")]).collect())
    assert got[7] == "v02999" and len(got) == 20


SNAP = "k int, d int, a string, b string, ts int"


def _snapshots(spark):
    # (key, load, tracked a, tracked b, load time); key 3 returns to an old value
    data = [
        (1, 1, "x", None, 10), (1, 2, "x", None, 20), (1, 3, "y", None, 30),
        (2, 2, None, None, 20), (2, 4, None, "q", 40),
        (3, 1, "p", "p", 10), (3, 2, "r", "p", 20), (3, 3, "p", "p", 30), (3, 4, "p", "p", 40),
    ]
    return spark.createDataFrame(data, SNAP)


def test_versions_from_loads(spark):
    v = versions_from_loads(_snapshots(spark), ["k"], "d", ["a", "b"])
    assert rows(v, "k", "d", "is_current") == [
        (1, 1, False), (1, 3, True), (2, 2, False), (2, 4, True), (3, 1, False), (3, 2, False), (3, 3, True),
    ]


def test_scd2_fold_equals_bulk_and_replay_is_noop(spark):
    snaps = _snapshots(spark).withColumnRenamed("ts", "valid_from")
    state = None
    for d in range(1, 5):
        batch = snaps.where(F.col("d") == d).drop("d")
        state = batch.withColumn("is_current", F.lit(True)) if state is None else scd2_merge(
            state, batch, ["k"], ["a", "b"]
        )
        state = spark.createDataFrame(state.collect(), state.schema)
    bulk = versions_from_loads(_snapshots(spark), ["k"], "d", ["a", "b"])
    assert rows(state, "k", "valid_from", "a", "b", "is_current") == rows(
        bulk, "k", "ts", "a", "b", "is_current"
    )
    again = scd2_merge(state, snaps.where("d = 2").drop("d"), ["k"], ["a", "b"])
    assert rows(again) == rows(state)


def test_scd2_merge_compares_canonical_forms(spark):
    table = "k int, a string, valid_from int, is_current boolean"
    state = spark.createDataFrame(
        [(1, '{"x": 1, "y": 2}', 10, True), (2, "[1]", 10, True), (3, None, 10, True), (None, "[]", 10, True)], table
    )
    batch = spark.createDataFrame(
        [(1, '{"y":2,"x":1}', 20), (2, "[2]", 20), (3, None, 20), (4, "[]", 20), (None, "[]", 20)],
        "k int, a string, valid_from int",
    )
    got = scd2_merge(state, batch, ["k"], ["a"], form=J.normalized)
    assert rows(got.where("k is not null")) == [
        (1, '{"x": 1, "y": 2}', 10, True), (2, "[1]", 10, False), (2, "[2]", 20, True), (3, None, 10, True), (4, "[]", 20, True)
    ]
    assert got.where("k is null and is_current").count() == 2  # NULL keys never match


def test_only_objects_are_objects(spark):
    texts = ['{}', '{"a": [1]}', "[]", '[{"a": 1}]', "1", '"{}"', "null", "{", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in J.with_parsed(df, "t", "v").select(J.is_object(F.col("v"))).collect()] == [True] * 2 + [False] * 7


GROUP = "u int, d int, title string, item string, ts int"


def _groups(spark):
    data = [
        (1, 1, "U", "a", 10), (1, 1, "U", "b", 10),
        (1, 2, "U", "b", 20), (1, 2, "U", "a", 20),            # same multiset, other order
        (1, 3, "U", "a", 30), (1, 3, "U", "a", 30), (1, 3, "U", "b", 30),  # a repeated: change
        (2, 1, "V", "x", 10), (2, 3, "V ", "x", 30),            # trailing space: change
        (3, 2, "W", None, 20), (3, 3, "W", None, 30),           # NULL member equal to NULL
    ]
    return spark.createDataFrame(data, GROUP)


def test_group_versions_from_loads(spark):
    v = group_versions_from_loads(_groups(spark), "u", "d", ["title", "item"])
    assert rows(v) == [(1, 1, False), (1, 3, True), (2, 1, False), (2, 3, True), (3, 2, True)]


def test_group_merge_fold_equals_bulk(spark):
    g = _groups(spark)
    state = None
    for d in (1, 2, 3):
        b = g.where(F.col("d") == d)
        starts = b.groupBy("u").agg(F.max("ts").alias("valid_from"))
        batch = b.join(starts, "u").select("u", "title", "item", "valid_from")
        state = batch.withColumn("is_current", F.lit(True)) if state is None else scd2_merge_groups(
            state, batch, "u", ["title", "item"]
        )
        state = spark.createDataFrame(state.collect(), state.schema)
    opened = group_versions_from_loads(g, "u", "d", ["title", "item"])
    bulk = g.join(opened, ["u", "d"]).select("u", "title", "item", F.col("ts").alias("valid_from"), "is_current")
    assert rows(state) == rows(bulk)


def test_append_changes_return_to_old_value_and_replay(spark):
    log = spark.createDataFrame([(1, "a", 1), (1, "b", 2)], "id int, s string, ts int")
    snap = spark.createDataFrame([(1, "a", 3), (2, None, 3)], "id int, s string, ts int")
    assert rows(append_changes(log, snap, ["id"], ["s"], "ts")) == [(1, "a", 3), (2, None, 3)]
    old = spark.createDataFrame([(1, "z", 2)], "id int, s string, ts int")
    assert append_changes(log, old, ["id"], ["s"], "ts").count() == 0


def test_validity_intervals_tile(spark):
    h = spark.createDataFrame([(1, 10), (1, 30), (1, 20), (2, 5)], "id int, valid_from int")
    assert rows(validity_intervals(h, ["id"])) == [(1, 10, 20), (1, 20, 30), (1, 30, None), (2, 5, None)]


def test_upsert_null_keys_and_null_overwrite(spark):
    t = spark.createDataFrame([(1, "old"), (2, "keep"), (None, "nk")], "id int, v string")
    b = spark.createDataFrame([(1, None), (3, "new"), (None, "nk2")], "id int, v string")
    assert rows(upsert(t, b, ["id"])) == sorted(
        [(1, None), (2, "keep"), (3, "new"), (None, "nk"), (None, "nk2")], key=lambda r: (r[0] is None, r)
    )


def test_insert_ignore_first_wins(spark):
    t = spark.createDataFrame([(1, "t")], "id int, v string")
    b = spark.createDataFrame([(1, "b"), (2, "z"), (2, "a"), (None, "n")], "id int, v string")
    got = rows(insert_ignore(t, b, ["id"], [asc("v")]))
    assert got == sorted([(1, "t"), (2, "a"), (None, "n")], key=_safe)


def test_append_new_rows_is_idempotent(spark):
    t = spark.createDataFrame([(1, None)], "a int, b string")
    b = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a int, b string")
    assert rows(append_new_rows(t, b, ["a", "b"])) == [(2, "x")]


def test_dense_sequence_orders_across_partitions(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("v")).repartition(7)
    got = dense_sequence(df, [F.col("v").asc()], 1).collect()
    assert sorted((r.v, r.id) for r in got) == [(v, v + 1) for v in range(500)]


def test_not_in_is_null_aware(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "x int")
    assert rows(not_in(left, "x", spark.createDataFrame([(1,)], "y int"), "y")) == [(2,)]
    assert not_in(left, "x", spark.createDataFrame([(1,), (None,)], "y int"), "y").count() == 0
    assert not_in(left, "x", spark.createDataFrame([], "y int"), "y").count() == 3


def test_json_normalized_ignores_key_order_and_spacing(spark):
    df = spark.createDataFrame(
        [('{"b": 1, "a": [ {"z":1,"y":"Q"} ]}',), ('{"a":[{"y":"Q","z":1}],"b":1}',), ('[1,',), (None,)], "x string"
    )
    n = [r[0] for r in df.select(J.normalized("x")).collect()]
    assert n[0] == n[1] and n[2] is None and n[3] is None
    bad = [r[0] for r in df.select(J.is_malformed("x")).collect()]
    assert bad == [False, False, True, False]


def test_extract_code_and_names(spark):
    df = spark.createDataFrame([("x12345678",), ("A.007",), ("abc",), (None,)], "c string")
    assert [r[0] for r in df.select(extract_code(F.col("c"))).collect()] == [123456, 7, None, None]
    n = spark.createDataFrame([(None, None), ("A", None)], "f string, l string")
    assert [r[0] for r in n.select(concat_names(F.col("f"), F.col("l"))).collect()] == [" ", "A "]
