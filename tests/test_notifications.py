"""Notifications against following each rule's alarms one by one."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from compare import assert_same, spark_rows
from folders import data_dir

from orbitguard.operators.notifications import notifications
from orbitguard.plans import rule_jobs
from orbitguard.plans.table_run import TableRun

START = datetime(2026, 3, 2, tzinfo=timezone.utc)
COLUMNS = "spacecraft_id string, rule_idx int, ts timestamp, rule_id string, priority string, kind string"


def one_by_one(alarms, cooldown):
    found = []
    for craft, rule, ts, *names in sorted(alarms, key=lambda a: a[:3]):
        last = found[-1] if found and found[-1][:2] == [craft, rule] else None
        if last and ts < last[2] + cooldown:
            last[6:] = last[6] + 1, ts
        else:
            found.append([craft, rule, ts, *names, 0, ts])
    return found


@pytest.mark.parametrize("chunk_cooldowns", [1, 3, 24])
def test_notifications_do_not_depend_on_chunks(spark, chunk_cooldowns):
    pick = random.Random(7)
    times = {0: [pick.randrange(500) for _ in range(300)], 1: range(0, 400, 3), 2: [5, 5, 5], 3: [0, 10, 19, 20, 95, 300, 309], 4: [*range(50), *range(200, 260, 7)]}
    alarms = [(craft, rule, START + timedelta(seconds=s), "R", "HIGH", "base") for craft in ("A", "B") for rule, own in times.items() for s in own]
    found = notifications(spark.createDataFrame(alarms, COLUMNS).repartition(3), 10_000_000, chunk_cooldowns)
    want = spark.createDataFrame([tuple(r) for r in one_by_one(alarms, timedelta(seconds=10))], f"{COLUMNS}, suppressed long, last_ts timestamp")
    assert_same(spark_rows(found), spark_rows(want), "notifications")


def test_no_alarms_and_no_cooldown(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert notifications(none).count() == 0
    with pytest.raises(ValueError):
        notifications(none, 0)


def test_notifications_of_a_fleet(spark):
    folder = data_dir("odd")
    alarms = TableRun(spark, folder).ordered_rows().select("spacecraft_id", "rule_idx", "ts", "rule_id", "priority", "kind")
    want = one_by_one([tuple(r) for r in alarms.collect()], timedelta(hours=1))
    assert want
    expected = spark.createDataFrame([tuple(r) for r in want], f"{COLUMNS}, suppressed long, last_ts timestamp")
    assert_same(spark_rows(rule_jobs.alarm_notifications(spark, folder)), spark_rows(expected), "fleet")
