"""Logs and audit files written as text."""

from __future__ import annotations

from pathlib import Path

from orbitguard.sinks.text_files import write_text_files


def test_each_key_has_one_ordered_file_and_old_files_go(spark, tmp_path):
    names = ["a=1/b.csv", "50% [é].csv", "", None]  # made up, with characters that a folder name cannot hold
    rows = [(name, batch, n, f"{name} {batch} {n}") for name in names for batch in (1, 2) for n in range(30_000 if (name, batch) == (names[0], 1) else 3)]
    rows.append(("50% [é].csv", 2, 3, None))
    schema = "source_file string, batch_no long, line_no long, line string"
    path = str(tmp_path / "audit")
    write_text_files(spark.createDataFrame([("old", 9, 1, "old")], schema), path, ["source_file", "batch_no"], ["line_no"])
    write_text_files(spark.createDataFrame(rows[::-1], schema), path, ["source_file", "batch_no"], ["line_no"])

    files = [p for p in Path(path).rglob("part-*") if p.is_file()]
    assert len(files) == len({row[:2] for row in rows})
    want = {}
    for name, batch, _, line in rows:  # a folder name cannot tell an empty value from a missing one
        want.setdefault((name or None, batch), []).append(line or "")
    found = {}
    for row in spark.read.text(path).select("source_file", "batch_no", "value").collect():
        found.setdefault((row.source_file, row.batch_no), []).append(row.value)
    assert {k: v if k[0] else sorted(v) for k, v in found.items()} == {k: v if k[0] else sorted(v) for k, v in want.items()}
    assert (Path(path) / "_SUCCESS").exists()


def test_no_lines_give_no_files(spark, tmp_path):
    nothing = spark.createDataFrame([], "source_file string, log string, line_order long, line string")
    write_text_files(nothing, str(tmp_path / "logs"), ["source_file", "log"], ["line_order"])
    assert [p.name for p in (tmp_path / "logs").iterdir() if not p.name.startswith(".")] == ["_SUCCESS"]
