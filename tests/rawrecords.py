"""Building small raw frames from Python records (absent keys stay absent, None becomes JSON null)."""

from __future__ import annotations

import json

from callsift import schema

# A valid record, made up for the tests.
BASE = {
    "call_id": "C1",
    "agent_id": "AGT001",
    "customer_phone": "7000000001",
    "start_time": "2024-01-02T10:00:00",
    "end_time": "2024-01-02T10:02:00",
    "call_outcome": "connected",
    "language": "Hindi",
    "disposition_code": "SALE",
    "amount_promised": 100.5,
    "retry_flag": False,
}

_ABSENT = object()


def record(**changes) -> dict:
    rec = dict(BASE)
    for k, v in changes.items():
        if v is _ABSENT:
            rec.pop(k, None)
        else:
            rec[k] = v
    return rec


def absent():
    return _ABSENT


def raw_frame(spark, records, batch_id: int = 1):
    """One batch of records in list order (line_no is the position)."""
    rows = []
    for i, r in enumerate(records):
        text = r if isinstance(r, str) else json.dumps(r, ensure_ascii=False)
        rows.append((batch_id, i, None, text))
    return spark.createDataFrame(rows, schema.RAW_RECORD_SCHEMA)
