"""Small raw input tables made by tests."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from stratum.warehouse.schemas import RAW_TABLES


def raw_folder(spark, **tables) -> str:
    """A folder with every raw table; those not given are empty. Rows are dicts, missing columns NULL."""
    folder = tempfile.mkdtemp(prefix="stratum-raw-")
    for name, schema in RAW_TABLES.items():
        columns = spark.createDataFrame([], schema).schema.names
        rows = [tuple(row.get(c) for c in columns) for row in tables.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def at(day: int, hour: int = 1) -> dt.datetime:
    return dt.datetime(2024, 9, day, hour)


def plan_doc(day: int, id: int, plans=(), courses=(), **more) -> dict:
    return {
        "load_ts": at(day), "page": 1, "id": id,
        "academic_plan_in_field_of_study": json.dumps([{"ap_isu_id": p} for p in plans]),
        "wp_in_academic_plan": json.dumps(list(courses)),
    } | more


def unit_course(day: int, unit: int, title: str, id: int, editors=(), **more) -> dict:
    course = {"id": id, "title": f"course {id}", "discipline_code": str(id), "editors": list(editors)}
    return {"load_ts": at(day), "fak_id": unit, "fak_title": title, "wp_list": json.dumps(course)} | more


def plan_file(plan: int, **fields) -> dict:
    record = {"id": plan, "training_period": "4", "direction_id": "1", "direction_code": "01", "direction_name": "a"} | fields
    return {"file_name": f"{plan}.json", "modified_at": at(1), "content": json.dumps({"result": [record]})}
