"""The job on text folders: cleaned lines keep blank lines, picks come back in
order, and existing outputs are never overwritten."""

from __future__ import annotations

import tempfile
from collections import Counter
from pathlib import Path

import pytest

from tracemask.plans.lines import anonymize_text
from tracemask.sources.text import read_ordered_lines, read_suppressed_items, scan_lines

LINES = ["x1, x2, x3", "x3, x2, x1", "x1, x4, x2", "x3, x4", "x5, x1", "x2, x5", "x4"]


def _write(folder: Path, lines: list[str]) -> None:
    folder.mkdir(parents=True)
    (folder / "part-0.txt").write_text("\n".join(lines) + "\n", encoding="utf-8")


def test_text_job_round_trip(spark):
    root = Path(tempfile.mkdtemp(prefix="text-job-"))
    _write(root / "in", LINES)
    out, picks = str(root / "out"), str(root / "picks")
    anonymize_text(spark, str(root / "in"), out, picks, 2, 2)
    cleaned = Counter(r["value"] for r in scan_lines(spark, out).collect())
    assert cleaned == Counter(["x1, x2, x3", "x3, x2, x1", "x1, x2", "x3", "x1", "x2", ""])
    assert [r["value"] for r in read_ordered_lines(spark, picks).orderBy("line_no").collect()] == ["x4", "x5"]
    with pytest.raises(Exception):
        anonymize_text(spark, str(root / "in"), out, str(root / "picks2"), 2, 2)


def test_saved_list_reader(spark):
    root = Path(tempfile.mkdtemp(prefix="saved-list-"))
    # A made-up saved list: ranked lines, a header, a CR, padding and a blank line.
    _write(root / "list", ["item\tdegree", "x1\t5", "x2", "x1\t3", " x3 \t9\r", "", "\t9"])
    items = sorted(r["item"] for r in read_suppressed_items(spark, str(root / "list")).collect())
    assert items == ["item", "x1", "x2", "x3"]


def test_scan_reads_subfolders_and_keeps_folder_names(spark, tmp_path):
    for name, text in [("w1/part-0.txt", "x1, x2\n\n"), ("batch=007/part-0.txt", "x3\rx4\n"), ("batch=a b%25+c/part-0.txt", "x5\n")]:
        file = tmp_path / "in" / name
        file.parent.mkdir(parents=True)
        file.write_bytes(text.encode())
    got = {(r["batch"], r["value"]) for r in scan_lines(spark, str(tmp_path / "in"), ["batch"]).collect()}
    assert got == {(None, "x1, x2"), (None, ""), ("007", "x3\rx4"), ("a b%+c", "x5")}
