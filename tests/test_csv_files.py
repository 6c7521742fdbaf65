"""Evaluation of CSV files with differing headers. All files are made up for the tests."""

import pytest

from demandscope.plans.csv_files import FilePair, evaluate_files, require_all_scored


def write(path, header, *rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([header, *rows]) + "\n", encoding="utf-8")
    return str(path)


def result(spark, out, name):
    return [r.asDict() for r in spark.read.parquet(f"{out}/{name}").collect()]


def test_each_run_is_scored_by_its_own_headers(spark, tmp_path):
    sales = write(tmp_path / "a.csv", "item,shop,Biz_Date,is_holiday,Truth", 'A,"S ""1""",2026-01-03,yes,10', "B,,2026-01-05,0, 5 ", "B,x,2026-01-05,0,7")
    pairs = [
        FilePair("r1", write(tmp_path / "runs" / "one" / "p.csv", "﻿shop,item,Biz_Date,Y_PRED", '"S ""1""",A,2026-01-03,8', ",B,2026-01-05,5", "x ,B,2026-01-05,5"), sales),
        FilePair("r2", write(tmp_path / "p 2.csv", "Biz_Date,item,shop,pred", "2026-01-05,B,x,nan", "2026-01-05,B,,6"), sales),
        FilePair("r3", write(tmp_path / "p3.csv", "sku,Forecast", "A,1", "A,3"), write(tmp_path / "a3.csv", "size,sku,actual", "x,A,2")),
    ]
    out = str(tmp_path / "out")
    rows = {r.run_id: r for r in evaluate_files(spark, pairs, out).collect()}
    found = {k: (r.prediction_column, r.actual_column, r.date_column, r.key_columns) for k, r in rows.items()}
    keys = ["Biz_Date", "item", "shop"]
    assert found == {"r1": ("Y_PRED", "Truth", "Biz_Date", keys), "r2": ("pred", "Truth", "Biz_Date", keys), "r3": ("Forecast", "actual", None, ["sku"])}
    assert {k: (r.rows, r.wape) for k, r in rows.items()} == {"r1": (2, 2 / 15), "r2": (1, 1 / 5), "r3": (2, 2 / 4)}
    scenes = {(r["run_id"], r["scene"]) for r in result(spark, out, "scenes")}
    assert ("r1", "weekend;high_target;underestimate;holiday") in scenes and ("r3", "high_target;overestimate") in scenes
    assert result(spark, out, "failures") == []
    require_all_scored(spark, out)


def test_extremes_and_streaks_follow_the_found_keys(spark, tmp_path):
    wrong = {("A", 1): 70, ("A", 2): 81, ("A", 3): 82, ("A", 4): 120, ("B", 1): 125, ("B", 2): 122, ("B", 3): 123, ("C", 1): 108}
    forecast = write(tmp_path / "f.csv", "product,branch,sale_date,forecast", *(f"{k},S,2026-01-0{d},{v}" for (k, d), v in wrong.items()))
    sales = write(tmp_path / "s.csv", "branch,sale_date,product,sales", *(f"S,2026-01-0{d},{k},100" for k, d in wrong))
    evaluate_files(spark, [FilePair("r", forecast, sales)], str(tmp_path / "out"))
    cases = result(spark, tmp_path / "out", "badcases")
    streaks = {(r["badcase_type"], r["keys"]["product"], r["keys"]["branch"], r["streak_length"], r["streak_start_date"], r["streak_end_date"]) for r in cases if r["streak_length"]}
    assert streaks == {("consecutive_underestimate", "A", "S", 3, "2026-01-01", "2026-01-03"), ("consecutive_overestimate", "B", "S", 3, "2026-01-01", "2026-01-03")}
    extreme = {(r["badcase_type"], r["keys"]["product"], r["ds"]) for r in cases if r["badcase_type"].startswith("extreme")}
    assert extreme == {("extreme_underestimate", "A", "2026-01-01"), ("extreme_overestimate", "B", "2026-01-01"), ("extreme_overestimate", "B", "2026-01-02"), ("extreme_overestimate", "B", "2026-01-03")}


def test_runs_that_cannot_be_scored_are_reported(spark, tmp_path):
    sales = write(tmp_path / "s.csv", "sku,day,sales", "A,1,5", "B,1,x")
    pairs = [
        FilePair("fine", write(tmp_path / "0.csv", "sku,day,pred", "A,1,5"), sales),
        FilePair("no_value", write(tmp_path / "1.csv", "sku,day,guess", "A,1,5"), sales),
        FilePair("no_actual", write(tmp_path / "2.csv", "sku,day,pred", "A,1,5"), write(tmp_path / "t.csv", "sku,day,units", "A,1,5")),
        FilePair("no_key", write(tmp_path / "3.csv", "article,pred", "A,5"), sales),
        FilePair("no_match", write(tmp_path / "4.csv", "sku,day,pred", "C,1,5"), sales),
        FilePair("no_number", write(tmp_path / "5.csv", "sku,day,pred", "B,1,5"), sales),
        FilePair("no_file", str(tmp_path / "6.csv"), sales),
    ]
    out = str(tmp_path / "out")
    assert [r.run_id for r in evaluate_files(spark, pairs, out).collect()] == ["fine"]
    reasons = {r["run_id"]: r["reason"] for r in result(spark, out, "failures")}
    assert reasons["no_value"].startswith("no prediction column") and reasons["no_actual"].startswith("no actual column")
    assert reasons["no_key"].endswith("no key column") and reasons["no_file"].startswith("no rows at")
    assert reasons["no_match"] == "no prediction matches an actual" and reasons["no_number"] == "no matching row has two numbers"
    assert len(reasons) == 6
    with pytest.raises(ValueError, match="no_actual: no actual column"):
        require_all_scored(spark, out)
