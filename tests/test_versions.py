"""Rule file histories: differences between uploads, and monitoring by the upload in force."""

import json
from datetime import datetime, timezone

import pytest

from orbitguard.plans.version_jobs import RuleHistory, rule_changes, versioned_alarms

STEP = {"rule_id": "R1", "type": "step_diff", "sensor_id": "S", "operator": ">", "value": 5}
STREAK = {"rule_id": "R2", "type": "stateful", "sensor_id": "S", "value": 10, "consecutive_measurements": 2}
BOTH = {"rule_id": "C", "type": "correlation", "logic": "AND", "conditions": ["R1", "R2"]}
# Uploads made up for the test, by minute: (minute, id, body).
UPLOADS = [
    (10, 1, json.dumps([STEP, STREAK])),
    (20, 2, "[{}]"),
    (30, 3, "[]"),
    (30, 4, json.dumps([STREAK | {"priority": "high"}, STEP | {"value": 5.0}, STEP, BOTH])),
    (40, 5, '[{"sensor_id": "S", "priority": "HIGH", "consecutive_measurements": 2, "value": 1e1, "type": "stateful", "rule_id": "R2"},'
            + json.dumps([STEP | {"type": "step_difference"}, STEP, BOTH])[1:]),
    (50, 6, json.dumps([BOTH | {"conditions": ["R2", "R1"]}, STEP | {"value": 6, "operator": ">="}])),
]


def at(minute: int) -> datetime:
    return datetime(2026, 3, 2, 0, minute, tzinfo=timezone.utc)


@pytest.fixture
def history(spark, tmp_path):
    rows = [(k, "A", "rules.json", at(minute), body) for minute, k, body in UPLOADS]
    uploads = spark.createDataFrame(rows, "upload_id long, spacecraft_id string, file_name string, uploaded_at timestamp, body string")
    return RuleHistory(uploads, str(tmp_path / "history"))


def test_changes_between_accepted_uploads(history):
    found = {(r.upload_id, r.rule_id, r.copy_no, r.change, tuple(r.changed_fields)) for r in rule_changes(history).collect()}
    assert found == {
        (1, "R1", 1, "added", ()), (1, "R2", 1, "added", ()),
        (3, "R1", 1, "removed", ()), (3, "R2", 1, "removed", ()),
        (4, "R1", 1, "added", ()), (4, "R1", 2, "added", ()), (4, "R2", 1, "added", ()), (4, "C", 1, "added", ()),
        (6, "R1", 2, "removed", ()), (6, "R2", 1, "removed", ()),
        (6, "R1", 1, "changed", ("op", "threshold")), (6, "C", 1, "changed", ("conditions",)),
    }
    assert [(r.upload_id, r.error) for r in history.rejected.collect()] == [(2, "missing_rule_id")]


def test_each_upload_is_a_fresh_run(spark, history):
    values = {5: 99.0, 10: 0.0, 11: 20.0, 25: 21.0, 30: 40.0, 39: 50.0, 40: 60.0, 41: 70.0, 50: 80.0, 51: 90.0}
    rows = [(k, "A", "S", at(minute), value, at(59)) for k, (minute, value) in enumerate(values.items())]
    rows += [rows[2], (90, "A", "s", at(11), 500.0, at(59)), (91, "A", None, at(11), 1.0, at(59)), (92, "B", "S", at(12), 500.0, at(59))]
    readings = spark.createDataFrame(rows, "reading_id long, spacecraft_id string, sensor_id string, ts timestamp, value double, received_at timestamp")
    catalog = spark.createDataFrame([("A", "S", 0), ("B", "S", 0)], "spacecraft_id string, sensor_id string, ordinal int")
    alarms = versioned_alarms(readings, catalog, history, chunk_micros=60_000_000).collect()
    found = {(r.ts.minute, r.alarm_rank, r.upload_id, r.rule_id, r.rule_idx, r.reading_id) for r in alarms}
    assert found == {
        (11, 1, 1, "R1", 0, 2), (25, 1, 1, "R2", 1, 3),
        (39, 1, 4, "R2", 0, 5), (39, 2, 4, "C", 3, None), (39, 3, 4, "R1", 1, 5), (39, 4, 4, "R1", 2, 5),
        (41, 1, 5, "R2", 0, 7), (41, 2, 5, "C", 3, None), (41, 3, 5, "R1", 1, 7), (41, 4, 5, "R1", 2, 7),
        (51, 1, 6, "R1", 1, 9),
    }
