"""The impact of late readings against evaluating the fleet twice."""

import os
from collections import defaultdict

import duckdb
import pytest
from compare import duck_rows, spark_rows
from folders import data_dir

from orbitguard.plans.late_jobs import late_data_impact
from orbitguard.plans.table_sql import FRAME_STATUS_SQL, ORDERED_ALARMS_SQL


@pytest.mark.parametrize("name,delay", [("sf0.001", 600), ("odd", 60)])
def test_impact_equals_comparing_two_full_evaluations(spark, tmp_path, name, delay):
    folder = data_dir(name)
    for table in ("sensor_yaml_lines", "rule_files"):
        os.symlink(f"{folder}/{table}.parquet", tmp_path / f"{table}.parquet")
    duckdb.sql(f"COPY (FROM '{folder}/sensor_readings.parquet' WHERE received_at - ts <= INTERVAL {delay} SECOND) TO '{tmp_path}/sensor_readings.parquet'")
    alarms, status = [], []
    for view in (folder, str(tmp_path)):
        # spacecraft_id, ts, alarm_rank, kind, rule_idx, rule_id, priority, reading_id, ...
        alarms.append({(r[0], r[1], r[3], r[4], r[7]) for r in duck_rows(ORDERED_ALARMS_SQL, view)})
        status.append({(r[0], r[1]): r[5] for r in duck_rows(FRAME_STATUS_SQL, view)})
    want = defaultdict(lambda: [0, 0])
    for k, only in enumerate((alarms[0] - alarms[1], alarms[1] - alarms[0])):
        for alarm in only:
            want[alarm[:2]][k] += 1
    assert want
    found = spark_rows(late_data_impact(spark, folder, delay))
    assert set(found) == {(*frame, status[1].get(frame), status[0][frame], *counts) for frame, counts in want.items()}
