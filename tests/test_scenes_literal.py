"""Leading scenes of made-up totals, and scene labels of made-up pairs."""

from pyspark.sql import functions as F

from demandscope.operators import scenes, scoring

NAN = float("nan")


def test_unknown_errors_come_last_and_have_no_share(spark):
    totals = spark.createDataFrame(
        [("r", "a", 6.0, 0.5), ("r", "b", NAN, NAN), ("r", "c", 2.0, None), ("r", "d", 2.0, 0.1), ("s", "b", NAN, NAN), ("s", "a", NAN, 0.2), ("s", "c", 0.0, None)],
        "run_id string, scene string, abs_error_sum double, wape double",
    )
    rows = sorted(scenes.top_contributors(totals).collect(), key=lambda r: (r.run_id, r["rank"]))
    assert [(r.run_id, r.scene, r.share) for r in rows] == [("r", "a", 0.6), ("r", "d", 0.2), ("r", "c", 0.2), ("s", "c", None), ("s", "a", None), ("s", "b", None)]


def test_days_and_flags_are_read_before_the_join(spark):
    forecasts = spark.createDataFrame([("r", "test", "a", "s", d, "12") for d in ("2026-01-03", "20260105", "soon")], "run_id string, split string, sku string, store string, ds string, prediction string")
    actuals = spark.createDataFrame(
        [("a", "s", "2026-01-03", "10", " Yes", "0", None, "29"), ("a", "s", "20260105", "10", "no", "TRUE", "1", "x"), ("a", "s", "soon", "10", None, "", "y", "nan")],
        "sku string, store string, ds string, actual string, is_holiday string, is_peak_day string, is_long_tail string, history_days string",
    )
    pairs = scoring.run_pairs(forecasts, actuals)
    kinds = dict(pairs.dtypes)
    assert [kinds[c] for c in ("is_weekend", "is_holiday", "is_peak_day", "is_long_tail", "history_days")] == ["boolean"] * 4 + ["double"]
    want = {
        "2026-01-03": "weekend;high_target;overestimate;holiday;not_peak_day;not_long_tail;short_history",
        "20260105": "weekday;high_target;overestimate;not_holiday;peak_day;long_tail;short_history",
        "soon": "weekday;high_target;overestimate;not_holiday;not_peak_day;long_tail;enough_history",
    }
    assert {r.ds: r.scene for r in scenes.scene_rows(pairs).collect()} == want
    text = forecasts.join(actuals, ["sku", "store", "ds"]).withColumns({c: F.col(c).cast("double") for c in ("actual", "prediction")})
    assert {r.ds: r.scene for r in scenes.scene_rows(text).collect()} == want
