"""Line, table and basket jobs on small tables made up for these tests, against
the plain-Python model or values worked out by hand."""

from __future__ import annotations

import pytest

from tests.helpers import model_anonymize, parse_line
from tracemask.plans import lines, table
from tracemask.sources.text import scan_lines

VALUES = ["x1, x2, x3", "x3, x2, x1", "x1, x2", "x2, x1", "x1, x2", "x1, x4", "x4", "x5", "", "x1, , x2", "x1,x2", "y1, x2"]


def _save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(str(folder / f"{name}.parquet"))


@pytest.fixture(scope="module")
def line_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("lines")
    rows = [(i, "a" if i < 9 else "b", value) for i, value in enumerate(VALUES)]
    _save(spark, folder, "traj_lines", rows, "line_id long, batch string, value string")
    return str(folder)


@pytest.fixture(scope="module")
def line_model():
    rows = [parse_line(value) for value in VALUES]
    picks, cleaned, _ = model_anonymize(rows, 2, 5)
    return rows, picks, cleaned


def test_information_loss(spark, line_dir, line_model):
    rows, picks, cleaned = line_model
    before, after = sum(map(len, rows)), sum(map(len, cleaned))
    emptied = sum(bool(a) and not b for a, b in zip(rows, cleaned, strict=True))
    (row,) = lines.information_loss(spark, line_dir).collect()
    assert (row["lines"], row["emptied"], row["items_before"], row["items_after"], row["picks"]) == (len(rows), emptied, before, after, len(picks))
    assert row["distinct_before"] == len({x for r in rows for x in r}) and row["distinct_after"] == len({x for r in cleaned for x in r})
    assert row["kept_share"] == pytest.approx(after / before)


def test_item_loss(spark, line_dir, line_model):
    rows, picks, _ = line_model
    expected = {(step, item, gain, sum(r.count(item) for r in rows), sum(item in r for r in rows)) for step, item, gain in picks}
    assert {tuple(r) for r in lines.item_loss(spark, line_dir).collect()} == expected


def test_cleaned_lines_hold_no_rare_pair_but_rare_single_items(spark, line_dir, line_model):
    _, _, cleaned = line_model
    assert lines.residual_rare_itemsets(spark, line_dir).isEmpty()
    single = [r[0] for r in cleaned if len(r) == 1]
    expected = {(i, r[0], single.count(r[0])) for i, r in enumerate(cleaned) if len(r) == 1 and single.count(r[0]) < 5}
    assert expected and {tuple(r) for r in lines.short_unique_rows(spark, line_dir).collect()} == expected


def test_quarantine(spark, line_dir, tmp_path):
    lines.split_quarantine(spark, line_dir, str(tmp_path / "clean"), str(tmp_path / "bad"))
    bad = {(r["line_id"], r["reason"]) for r in spark.read.parquet(str(tmp_path / "bad")).collect()}
    assert bad == {(8, "blank"), (9, "empty_item"), (10, "merged_item"), (11, "bad_item")}
    clean = sorted(r["value"] for r in scan_lines(spark, str(tmp_path / "clean")).collect())
    assert clean == sorted(VALUES[:8])


def test_batch_without_picks_has_a_pick_list(spark, tmp_path):
    batches = spark.createDataFrame([("a",), ("b",), (None,)], "batch string")
    picks = spark.createDataFrame([("a", 2, "x1"), ("a", 1, "x9"), (None, 1, "x3")], "batch string, step long, item string")
    lines.write_batch_picks(batches, picks, str(tmp_path / "picks"))
    found = {(r["batch"], r["value"]) for r in scan_lines(spark, str(tmp_path / "picks"), ["batch"]).collect()}
    assert found == {("a", "x9"), ("a", "x1"), ("b", ""), (None, "x3")}


def test_text_job_checks_both_outputs_first(spark, tmp_path):
    for name in ("in", "picks"):
        (tmp_path / name).mkdir()
    (tmp_path / "in" / "part-0.txt").write_text("x1, x2\n", encoding="utf-8")
    with pytest.raises(FileExistsError):
        lines.anonymize_text(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "picks"))
    assert not (tmp_path / "out").exists()


def test_picks_of_the_table(spark, tmp_path):
    rows = [["x1", "x2"], ["x1", "x3"], ["x1", None, "x4"], ["x5", "x6"], None, []]
    _save(spark, tmp_path, "trajectories", [(i, i, None, r, "survey_app") for i, r in enumerate(rows)],
          "traj_id long, user_id long, day date, items array<string>, source string")
    # A made-up saved list with a repeated item, padding, a blank line and an item of no trajectory.
    saved = [(1, "x6"), (2, " x3\t7\r"), (3, ""), (4, "x6"), (5, "x99")]
    _save(spark, tmp_path, "suppress_lists", [("kept", n, v) for n, v in saved], "list_name string, line_no int, value string")
    picks, _, _ = model_anonymize(rows, 2, 5)
    written = table.write_suppressed_items(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [(r["line_no"], r["item"]) for r in written] == [(step, item) for step, item, _ in picks]
    resumed = table.resume_hitting_set(spark, str(tmp_path), "kept").orderBy("step").collect()
    assert [tuple(r[c] for c in ("step", "item", "gain", "resumed")) for r in resumed] == [
        (1, "x6", 1, True), (2, "x3", 1, True), (3, "x99", 0, True), (4, "x1", 2, False)]


def test_parameter_sweep_counts_every_row(spark, tmp_path):
    # Made-up rows; two have no id.
    rows = [(1, ["x1", "x2"]), (None, ["x1", "x2"]), (None, ["x3", None]), (4, None)]
    _save(spark, tmp_path, "trajectories", rows, "traj_id long, items array<string>")
    got = table.parameter_sweep(spark, str(tmp_path), ms=(1,), ks=(2,)).collect()
    assert [tuple(row) for row in got] == [(1, 2, 1, 1, 5, 4, 1)]
