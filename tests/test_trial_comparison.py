"""Comparison of candidate runs with their baselines, on rows made up for the test."""

from demandscope.plans.compare import comparisons


def test_baseline_counts_however_it_ended(spark):
    runs = spark.createDataFrame(
        [("new", "failed", "2026-01-02", 0), ("failed", None, None, 1), ("lost", "unknown", "2026-01-02", 0), ("stopped", "silent", None, 0), ("silent", None, "2026-01-02", 0)],
        "run_id string, baseline_run_id string, finished_at string, exit_code int",
    )
    forecasts = spark.createDataFrame(
        [(run, "test", "a", "s", "2026-01-01", p) for run, p in (("new", "9"), ("failed", "5"), ("lost", "x"), ("stopped", "10"))],
        "run_id string, split string, sku string, store string, ds string, prediction string",
    )
    actuals = spark.createDataFrame([("a", "s", "2026-01-01", "10")], "sku string, store string, ds string, actual string")
    got = comparisons(forecasts, actuals, runs).select("run_id", "old_wape", "new_wape", "decision", "baseline_found", "retry")
    assert sorted(map(tuple, got.collect())) == [
        ("lost", 999.0, 0.0, "keep", False, False),  # no usable prediction: the sum of no errors is 0
        ("new", 0.5, 0.1, "keep", True, False),
        ("stopped", 999.0, 999.0, "rollback", True, True),
    ]
