"""Exact semantics on small rows built here, including odd ones."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from orbitguard.functions.compare import compare
from orbitguard.functions.numbers import audit_value_text, log_value_text, strict_double
from orbitguard.operators.batching import greedy_batches
from orbitguard.sources import catalog as cat
from orbitguard.sources import telemetry as tm


def test_strict_number_parsing(spark):
    cases = {
        "1.5": 1.5, "-2": -2.0, ".5": 0.5, "5.": 5.0, "1e3": 1000.0, "1E-2": 0.01, "0": 0.0, "-0.0": -0.0,
        "0e10": 0.0, "inf": math.inf, "-Infinity": -math.inf, "NaN": math.nan, "nan(abc_1)": math.nan,
        "-nan": math.nan, "1e-310": 1e-310,
        "+1": None, " 1": None, "1 ": None, "0x1A": None, "1f": None, "1,5": None, "": None, "1e400": None,
        "1e-400": None, "١": None, "infinit": None, "--1": None, ".": None, "e5": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "f string")
    got = {r["f"]: r["v"] for r in df.select("f", strict_double(F.col("f")).alias("v")).collect()}
    for text, want in cases.items():
        if want is None:
            assert got[text] is None, text
        elif math.isnan(want):
            assert math.isnan(got[text]), text
        else:
            assert got[text] == want and math.copysign(1, got[text]) == math.copysign(1, want), text


def test_line_checks_in_order(spark):
    # Made-up export lines covering every way a line can fail.
    lines = [
        (2, "T1,S1,1.5,LOW"), (3, "T1,S1,1.5,LOW\r"), (4, ""), (5, "T1,S1,1.5"), (6, "T1,S1,1.5,LOW,extra"),
        (7, 'T1,"S,1",1.5,LOW'), (8, "T1,S1,1.5,"), (9, "T1,ERR,1.5,LOW"), (10, "T1,S1,CORRUPT,LOW"),
        (11, "T1,S1,err,LOW"), (12, "T1,S1, 1.5,LOW"), (13, "T1,S1,+1,LOW"), (14, "T1,S1,1.5,banana"),
        (15, "T1,S1,1.5,LOW\r\r"), (16, "\r"), (17, "T1,S1\r,2,LOW"),
    ]
    rows = [("f", "SC", seq, line) for seq, line in lines] + [("f", "SC", 1, "timestamp,sensor_id,value,priority")]
    scan = tm.telemetry_scan(spark.createDataFrame(
        [(s, c, n, line) for s, c, n, line in rows], "source_file string, spacecraft_id string, line_no long, line string"
    ))
    got = {r["seq"]: r["reject_reason"] for r in tm.classify_lines(scan).collect()}
    assert 1 not in got
    assert got == {
        2: None, 3: None, 4: "malformed", 5: "malformed", 6: "malformed", 7: "malformed", 8: "corrupt",
        9: "corrupt", 10: "corrupt", 11: "not_a_number", 12: "not_a_number", 13: "not_a_number", 14: None,
        15: None, 16: "malformed", 17: None,
    }


def test_number_text(spark):
    values = [1.5, 100.0, 0.007812, -0.0, 1234567.0, 1e-9, 40.0, math.nan, math.inf, -math.inf, 0.1 + 0.2, 2.5e-7]
    values += [98765432109.87654, -98765432109.87654, 1073741824.9999999, 4294967295.5, 1e15 + 0.125, 2.0**53, 2.0**62, 1e18, 1e22, 1e23, -1.7e37]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    rows = df.select("v", log_value_text(F.col("v")).alias("log"), audit_value_text(F.col("v")).alias("audit")).collect()

    def c_log(v):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        text = ("%.6f" % v).rstrip("0")
        return text + "0" if text.endswith(".") else text

    def c_audit(v):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return "%g" % v

    for r in rows:
        assert r["log"] == c_log(r["v"]), r
        assert r["audit"] == c_audit(r["v"]), r


def test_ieee_comparisons(spark):
    nan, inf = math.nan, math.inf
    cases = [(nan, op, 1.0) for op in (">", ">=", "<", "<=", "==", "!=")] + [
        (inf, ">", 1e308), (-inf, "<", -1e308), (nan, "!=", nan), (1.0, "==", 1.0), (inf, "==", inf),
    ]
    df = spark.createDataFrame(cases, "a double, op string, b double")
    got = [r[0] for r in df.select(compare(F.col("a"), F.col("op"), F.col("b"))).collect()]
    assert got == [False, False, False, False, False, True, True, True, True, True, True]


def test_greedy_count_batches():
    assert greedy_batches(np.array([4] * 6), 5).tolist() == [1, 1, 2, 2, 3, 3]
    assert greedy_batches(np.array([3, 1, 1]), 0).tolist() == [1, 2, 3]
    assert greedy_batches(np.array([1, 1, 1]), 10).tolist() == [1, 1, 1]


def test_catalog_scan(spark):
    # Made-up catalog text with quoting, comments, nesting and repeats.
    text = [
        "sensors:", "  - id: TEMP-001", "    unit: C", "  - id: 'PRES-002'  ", '  - id: "VOLT-003"\r',
        "  - id:", "  - id: TEMP-001", "    calibration:", "      id: CAL-9 # note", "spacecraft_id: X", "\t- id:\tA B ",
    ]
    rows = [(i + 1, "SC", "f.yaml", i + 1, t) for i, t in enumerate(text)]
    df = spark.createDataFrame(rows, "line_id long, spacecraft_id string, config_file string, line_no long, line string")
    got = [(r["sensor_id"], r["ordinal"], r["line_no"]) for r in cat.sensor_catalog(df).orderBy("ordinal").collect()]
    assert got == [("TEMP-001", 0, 2), ("PRES-002", 1, 4), ("VOLT-003", 2, 5), ("CAL-9 # note", 3, 9), ("A B", 4, 11)]
    dups = cat.catalog_duplicates(df).collect()
    assert [(r["sensor_id"], r["listings"], list(r["line_nos"])) for r in dups] == [("TEMP-001", 2, [2, 7])]


def _readings(spark, rows):
    base = datetime.datetime(2026, 3, 2)
    data = [
        (rid, "SC", sensor, base + datetime.timedelta(seconds=sec), value, "LOW", base)
        for rid, sensor, sec, value in rows
    ]
    return spark.createDataFrame(
        data, "reading_id long, spacecraft_id string, sensor_id string, ts timestamp, value double, "
              "priority string, received_at timestamp"
    )


def _rules(spark, rules):
    return spark.createDataFrame(
        [("SC", i, *r) for i, r in enumerate(rules)],
        "spacecraft_id string, rule_idx int, rule_id string, type string, sensor_id string, op string, "
        "threshold double, priority string, consecutive int, logic string, conditions array<string>",
    )


def _catalog(spark, ids):
    return spark.createDataFrame([("SC", s, i, i + 1) for i, s in enumerate(ids)],
                                 "spacecraft_id string, sensor_id string, ordinal int, line_no long")


def _model(series, rules, catalog):
    """A direct Python restatement of the base rules, per catalogued sensor in (ts, reading_id) order."""
    def cmp(a, op, b):
        if math.isnan(a) or math.isnan(b):
            return op == "!="
        return {">": a > b, ">=": a >= b, "<": a < b, "<=": a <= b, "==": a == b, "!=": a != b}[op]

    out = set()
    for idx, (rid_, rtype, sensor, op, thr, _, n) in enumerate(rules):
        if sensor not in catalog:
            continue
        rows = sorted((r for r in series if r[1] == sensor), key=lambda r: (r[2], r[0]))
        prev, streak = None, 0
        for rid, _, _, value in rows:
            breach = cmp(value, op, thr)
            streak = streak + 1 if breach else 0
            fired = (
                (rtype == "threshold" and breach)
                or (rtype == "step_diff" and prev is not None and cmp(value - prev, op, thr))
                or (rtype == "stateful" and breach and streak >= n)
            )
            if fired:
                out.add((rid, idx))
            prev = value
    return out


@pytest.mark.parametrize("chunk_micros", [1_000_000, 7_000_000, 3_600_000_000])
def test_base_rules_match_model_at_any_chunk_size(spark, chunk_micros):
    from orbitguard.plans.table_run import TableRun

    # Made-up series of two sensors with NaN, infinities, repeats and out-of-order times.
    rng = np.random.default_rng(7)
    series = []
    rid = 0
    for sec in rng.permutation(60).tolist():
        for sensor in ("A", "B"):
            rid += 1
            value = float(rng.choice([0.0, 1.0, 2.0, 5.0, math.nan, math.inf]))
            series.append((rid, sensor, sec if sensor == "A" else sec // 3, value))
    series.append((rid + 1, "A", 10, 5.0))        # a second reading at one ts
    series.append((rid + 2, "UNKNOWN-1", 10, 99.0))  # outside the catalog: never judged
    rules = [
        ("R1", "threshold", "A", ">", 1.0, "HIGH", 1),
        ("R2", "step_diff", "A", ">=", 1.0, "LOW", 1),
        ("R3", "stateful", "A", ">=", 1.0, "MEDIUM", 3),
        ("R3", "stateful", "A", "!=", 2.0, "MEDIUM", 2),
        ("R4", "step_diff", "B", "!=", 0.0, "LOW", 1),
        ("R5", "stateful", "B", "<", 2.0, "LOW", 0),
        ("R6", "threshold", "UNKNOWN-1", ">", 0.0, "LOW", 1),
    ]
    readings = _readings(spark, series + [(r[0], r[1], r[2], r[3]) for r in series[:5]])  # redelivered copies
    rule_df = _rules(spark, [(a, t, s, o, th, p, n, "", []) for a, t, s, o, th, p, n in rules])
    run = TableRun(spark, "unused", chunk_micros=chunk_micros, readings=readings, rules=rule_df,
                   catalog=_catalog(spark, ["A", "B"]))
    got = {(r["reading_id"], r["rule_idx"]) for r in run.alarms.select("reading_id", "rule_idx").collect()}
    assert got == _model(series, rules, {"A", "B"})


def test_correlations_and_order(spark):
    from orbitguard.plans.table_run import TableRun

    series = [(1, "A", 0, 5.0), (2, "B", 0, 5.0), (3, "A", 0, 7.0), (4, "A", 1, 0.0), (5, "B", 1, 5.0)]
    rules = [
        ("R2", "threshold", "A", ">", 1.0, "LOW", 1, "", []),
        ("R10", "threshold", "B", ">", 1.0, "LOW", 1, "", []),
        ("C1", "correlation", "", ">", 0.0, "HIGH", 1, "AND", ["R2", "R10", "R2"]),
        ("C2", "correlation", "", ">", 0.0, "LOW", 1, "OR", ["C1", "R10"]),
        ("C3", "correlation", "", ">", 0.0, "MEDIUM", 1, "AND", []),
        ("C4", "correlation", "", ">", 0.0, "MEDIUM", 1, "OR", []),
        ("C5", "correlation", "", ">", 0.0, "HIGH", 1, "and", ["R2"]),
    ]
    run = TableRun(spark, "unused", readings=_readings(spark, series), rules=_rules(spark, rules),
                   catalog=_catalog(spark, ["A", "B"]))
    ordered = run.ordered_rows().orderBy("ts", "alarm_rank").collect()
    first = [(r["rule_id"], r["kind"], r["reading_id"], list(r["sensors"])) for r in ordered if r["ts"].second == 0]
    assert first == [
        ("C1", "correlation", None, ["A", "B", "A"]),
        ("C3", "correlation", None, []),
        ("C2", "correlation", None, ["B"]),
        ("R10", "base", 2, ["B"]),
        ("R2", "base", 1, ["A"]),
        ("R2", "base", 3, ["A"]),
    ]
    second = [(r["rule_id"], r["kind"]) for r in ordered if r["ts"].second == 1]
    assert second == [("C3", "correlation"), ("C2", "correlation"), ("R10", "base")]


def test_rule_loading_defaults_aliases_and_rejections(spark):
    from orbitguard.sources.rules import rule_catalog, rule_file_errors

    # Made-up rule files: one valid with every default and alias, and one per rejection.
    bodies = [
        '[{"rule_id":"A","type":"simple","sensor_id":"S"},'
        ' {"rule_id":5,"type":"step_difference","sensor_id":null,"operator":"<=","priority":"high",'
        '  "value":"5","consecutive_measurements":-2.9},'
        ' {"rule_id":"P","type":"stateful","sensor_id":"S","value":true,"consecutive_measurements":4.7},'
        ' {"rule_id":"C","type":"correlation","logic":"AND","conditions":["R1",5,null],"sub_rules":["X"]},'
        ' {"rule_id":"D","type":"correlation","logic":"OR","sub_rules":["X","Y"]}]',
        "[]",
        '{"rule_id":"A"}',
        "not json",
        "[1]",
        '[{"type":"threshold"}]',
        '[{"rule_id":"A"}]',
        '[{"rule_id":"A","type":"bogus"}]',
        '[{"rule_id":"A","type":"threshold","priority":"High"}]',
        '[{"rule_id":"A","type":"threshold","priority":null}]',
        '[{"rule_id":"A","type":"threshold","operator":"=>"}]',
        '[{"rule_id":"A","type":"threshold"},{"rule_id":"B","type":"threshold","operator":"=>"},{"type":"x"}]',
    ]
    rows = [(i, f"SC{i}", f"f{i}", datetime.datetime(2026, 1, 1), b) for i, b in enumerate(bodies)]
    files = spark.createDataFrame(rows, "file_id long, spacecraft_id string, file_name string, "
                                        "uploaded_at timestamp, body string")
    rules = [tuple(r) for r in rule_catalog(files).orderBy("spacecraft_id", "rule_idx").collect()]
    assert rules == [
        ("SC0", 0, "A", "threshold", "S", ">", 0.0, "LOW", 1, "", []),
        ("SC0", 1, "", "step_diff", "", "<=", 0.0, "HIGH", -2, "", []),
        ("SC0", 2, "P", "stateful", "S", ">", 1.0, "LOW", 4, "", []),
        ("SC0", 3, "C", "correlation", "", ">", 0.0, "LOW", 1, "AND", ["R1", "", ""]),
        ("SC0", 4, "D", "correlation", "", ">", 0.0, "LOW", 1, "OR", ["X", "Y"]),
    ]
    errors = {r["file_id"]: (r["error"], r["element_index"]) for r in rule_file_errors(files).collect()}
    assert errors == {
        2: ("root_not_array", None), 3: ("invalid_json", None), 4: ("element_not_object", 0),
        5: ("missing_rule_id", 0), 6: ("missing_type", 0), 7: ("unknown_type", 0), 8: ("unknown_priority", 0),
        9: ("unknown_priority", 0), 10: ("unknown_operator", 0), 11: ("unknown_operator", 1),
    }


def test_rule_loading_keeps_first_of_repeated_keys_and_clamps_counts(spark):
    from orbitguard.sources.rules import rule_catalog, rule_file_errors

    # Made-up rule files: repeated keys, counts beyond an int, and text that is no JSON either way.
    bodies = [
        '[{"rule_id":"A","type":"stateful","rule_id":"B","value":1.5,"value":2,"consecutive_measurements":1e12}]',
        '[{"rule_id":"C","type":"stateful","consecutive_measurements":-1e12}]',
        '[{"rule_id":"D","type":"threshold","value":NaN,"value":1}]',
        None,
    ]
    files = spark.createDataFrame([(i, f"SC{i}", "rules.json", b) for i, b in enumerate(bodies)], "file_id long, spacecraft_id string, file_name string, body string")
    rules = [tuple(r) for r in rule_catalog(files).select("rule_id", "threshold", "consecutive").orderBy("rule_id").collect()]
    assert rules == [("A", 1.5, 2**31 - 1), ("C", 0.0, -(2**31))]
    assert {r["file_id"]: r["error"] for r in rule_file_errors(files).collect()} == {2: "invalid_json", 3: "invalid_json"}


@pytest.mark.parametrize("n", [0, 1, 5, 12])
def test_chunked_count_batches_equal_one_greedy_pass(spark, n):
    from orbitguard.operators.batching import count_batches

    # Made-up frame sizes of two files, including empty-looking short files.
    rng = np.random.default_rng(n)
    files = {"f1": rng.integers(1, 9, 40).tolist(), "f2": rng.integers(1, 4, 7).tolist(), "f3": [3]}
    rows = [(f, i + 1, s) for f, sizes in files.items() for i, s in enumerate(sizes)]
    frames = spark.createDataFrame(rows, "source_file string, frame_no long, n_readings long")
    want = {(f, i + 1, int(b)) for f, sizes in files.items()
            for i, b in enumerate(greedy_batches(np.array(sizes), n))}
    for chunk in (1, 3, 7, 1000):
        got = {tuple(r) for r in count_batches(frames, n, chunk_frames=chunk).collect()}
        assert got == want, chunk
