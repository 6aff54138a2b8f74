"""Editor and title change tracking on small hand-made unit-course rows,
checked against a brute-force comparison written in plain Python."""

import datetime as dt
import json

from stratum.warehouse.analysis import editor_activity_by_load, unit_title_history


def _course(wp_id, editors):
    return json.dumps({"id": wp_id, "title": f"c{wp_id}", "editors": editors})


def _ed(i):
    # made-up editor records for the test
    return {"id": i, "username": f"u{i}"}


T1, T2, T3 = (dt.datetime(2024, 1, d, 1, 0) for d in (1, 2, 3))

# Versioned unit-course rows: unit 1 has three versions, unit 2 one, and
# the odd rows hold a repeated row, a non-object editor, an editor without
# id, a course without an integer id and a NULL editor list.
UNIT_ROWS = [
    (1, "U", _course(10, [_ed(1), _ed(2)]), T1),
    (1, "U", _course(10, [_ed(1), _ed(2)]), T1),
    (1, "U", _course(11, [_ed(3), "x"]), T1),
    (1, "U", _course(10, [_ed(2), _ed(4), {"username": "no id"}]), T2),
    (1, "U", json.dumps({"id": "12", "editors": [_ed(9)]}), T2),
    (1, "U", _course(11, None), T2),
    (1, "U", _course(10, [_ed(4)]), T3),
    (1, "U", _course(11, [_ed(3)]), T3),
    (2, "V", _course(20, [_ed(5)]), T1),
]


def _pairs(rows):
    out = {}
    for fak, _, wp_list, vf in rows:
        d = json.loads(wp_list)
        if not isinstance(d.get("id"), int):
            continue
        for e in d.get("editors") or []:
            if isinstance(e, dict) and e.get("id") is not None:
                out.setdefault((fak, vf), set()).add((d["id"], e["id"]))
    return out


def _brute_force(rows):
    pairs = _pairs(rows)
    versions = {}
    for fak, _, _, vf in rows:
        versions.setdefault(fak, set()).add(vf)
    out = []
    for fak, vs in versions.items():
        vs = sorted(vs)
        for old, new in zip(vs, vs[1:]):
            a, b = pairs.get((fak, old), set()), pairs.get((fak, new), set())
            out += [(fak, new, w, e, "added") for w, e in b - a]
            out += [(fak, new, w, e, "removed") for w, e in a - b]
    return sorted(out)


def test_editor_activity_matches_brute_force(spark):
    df = spark.createDataFrame(UNIT_ROWS, "fak_id bigint, fak_title string, wp_list string, valid_from timestamp_ntz")
    got = sorted(tuple(r) for r in editor_activity_by_load(df).collect())
    want = _brute_force(UNIT_ROWS)
    assert got == want
    assert (1, T2, 10, 1, "removed") in got and (1, T3, 11, 3, "added") in got


def test_unit_title_history_tracks_renames(spark):
    raw = spark.createDataFrame(
        [
            (T1, 1, "Unit", "{}"),
            (T1, 1, "Unit", "not json"),
            (T2, 1, "Unit ", "{}"),
            (T3, 1, "Unit", "{}"),
            (T3, 2, None, "{}"),
        ],
        "load_ts timestamp_ntz, fak_id bigint, fak_title string, wp_list string",
    )
    got = sorted((tuple(r) for r in unit_title_history(raw).collect()), key=lambda r: (r[0], r[1] or ""))
    assert got == [(1, "Unit", T1, T3, 2), (1, "Unit ", T2, T2, 1), (2, None, T3, T3, 1)]
