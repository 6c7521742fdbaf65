"""Slice changes of made-up runs, with values worked out by hand."""

from demandscope.operators.slices import slice_changes

COLUMNS = "run_id string, ds string, actual double, prediction double, is_holiday string, is_peak_day string, is_long_tail string, history_days string"


def test_the_baseline_is_cut_by_the_candidates_quartiles(spark):
    def pairs(run, values, error):
        return [(run, "2026-01-03" if a == 4 else "20260105", float(a), float(a + error), "1", None, "no", "40" if a == 4 else "unknown") for a in values]

    # Alone, the baseline's quartiles would be 2 and 40; those of the candidate are 2 and 3.
    rows = pairs("base", [1, 2, 4, 40, 50], 2) + pairs("new", [1, 2, 3, 4], -1) + pairs("other", [5], 0)
    runs = spark.createDataFrame([("base", None), ("new", "base"), ("other", "lost"), ("none", "base")], "run_id string, baseline_run_id string")
    found = {(r.run_id, r.slice): r for r in slice_changes(spark.createDataFrame(rows, COLUMNS), runs).collect()}
    assert {r for r, _ in found} == {"new", "other"}
    assert {s for r, s in found if r == "new"} == {
        "all", "weekend", "weekday", "high_target", "low_target", "holiday", "not_peak_day", "not_long_tail", "short_history", "enough_history",
    }
    high = found["new", "high_target"]
    assert (high.old_rows, high.new_rows, high.old_wape, high.new_wape) == (3, 2, 6 / 94, 2 / 7)
    assert (high.wape_delta, high.bias_delta) == (round(6 / 94 - 2 / 7, 6), round(2 / 7 - 6 / 94, 6))
    assert found["new", "weekend"].old_rows == 1 and found["new", "enough_history"].new_bias == -1 / 4
    other = found["other", "all"]
    assert (other.old_rows, other.old_wape, other.new_wape, other.wape_delta) == (0, None, 0.0, None)
