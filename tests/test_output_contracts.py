"""Scores under layered output contracts, on outputs made up for the tests."""

import pytest

from demandscope.operators.contracts import contract_scores, layered_contracts

DEFAULTS = {"split_column": "split", "split_filter": "test", "actual_column": "actual", "prediction_column": "pred"}


@pytest.fixture(scope="module")
def runs(spark):
    return spark.createDataFrame([("a", "m1"), ("b", "m2"), ("c", "m2"), ("d", None), ("e", "m1")], "run_id string, model string")


def test_later_layers_win_and_nulls_change_nothing(spark, runs):
    models = spark.createDataFrame([("m2", "floored", "valid")] * 2, "model string, prediction_column string, split_filter string")
    single = spark.createDataFrame([("c", None, "units"), ("a", "holdout", None)], "run_id string, split_filter string, actual_column string")
    rows = layered_contracts(runs, [DEFAULTS, models, single]).orderBy("run_id").collect()
    assert [(r.run_id, r.split_filter, r.actual_column, r.prediction_column) for r in rows] == [
        ("a", "holdout", "actual", "pred"), ("b", "valid", "actual", "floored"), ("c", "valid", "units", "floored"), ("d", "test", "actual", "pred"), ("e", "test", "actual", "pred"),
    ]
    with pytest.raises(ValueError):
        layered_contracts(runs, [{"split": "test"}])
    with pytest.raises(ValueError):
        layered_contracts(runs, [spark.createDataFrame([("x", "y")], "team string, split_filter string")])


def test_each_run_is_scored_or_says_why_not(spark, runs):
    outputs = spark.createDataFrame(
        [
            ("a", "test", "L", 10.0, 7.0, None, None), ("a", "test", "L", 10.0, None, None, None), ("a", "test", "L", None, 7.0, None, None), ("a", "valid", "L", 10.0, 1.0, None, None),
            ("b", "Test", "L", 1.0, 1.0, None, None), ("c", "test", "L", 1.0, 1.0, None, None), ("d", "test", "late", 8.0, None, -2.0, 2.0), ("e", "test", "L", 0.0, 1.0, None, None),
        ],
        "run_id string, split string, part string, actual double, pred double, diff double, abs_diff double",
    )
    own = spark.createDataFrame(
        [("c", None, None, "yhat", None, None), ("d", "part", "late", "yhat", "diff", "abs_diff")],
        "run_id string, split_column string, split_filter string, prediction_column string, error_column string, abs_error_column string",
    )
    rows = {r.run_id: (r.status, r.wape, r.bias, r.rows) for r in contract_scores(outputs, layered_contracts(runs, [DEFAULTS, own])).collect()}
    assert rows == {
        "a": ("ok", 3 / 20, -3 / 20, 3), "b": ("empty_split", None, None, None), "c": ("missing_columns", None, None, None),
        "d": ("ok", 2 / 8, -2 / 8, 1), "e": ("ok", None, None, 1),
    }
