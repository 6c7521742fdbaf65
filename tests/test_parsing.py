"""Number, date and flag parsing of raw text fields."""

import math

from pyspark.sql import functions as F

from demandscope.functions.parsing import lenient_number, parse_day, strict_number, truthy


def test_numbers(spark):
    # Made-up raw values as they appear in hand-written prediction and sales files.
    vals = [" 3.5 ", "-0.25", "1e1", "nan", "NaN", "n/a", "", None, "1,204", "2.0", "inf", "-Infinity", ".5", "5.", "1_000", "1d"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    rows = df.select(
        strict_number(F.col("v")).alias("s"),
        strict_number(F.col("v"), allow_infinity=False).alias("f"),
        lenient_number(F.col("v")).alias("l"),
    ).collect()
    got = {v: (r["s"], r["f"], r["l"]) for v, r in zip(vals, rows)}
    assert got[" 3.5 "] == (3.5, 3.5, 3.5)
    assert got["-0.25"][0] == -0.25 and got["1e1"][0] == 10.0
    assert got["nan"][0] is None and math.isnan(got["NaN"][2])
    assert got["n/a"] == (None, None, 0.0) and got[None] == (None, None, 0.0)
    assert got["1,204"][0] is None and got["1_000"][0] is None and got["1d"][0] is None
    assert got["inf"][0] == float("inf") and got["inf"][1] is None
    assert got["-Infinity"][0] == float("-inf")
    assert got[".5"][0] == 0.5 and got["5."][0] == 5.0


def test_days_and_flags(spark):
    df = spark.createDataFrame(
        [("2025-01-05", " Y "), ("20250105", "holiday"), ("2025-02-30", "no"), ("2025/01/05", None), ("2025-1-5", "0")],
        "d string, f string",
    )
    rows = df.select(parse_day(F.col("d")).alias("day"), truthy("f").alias("t")).collect()
    assert [str(r["day"]) for r in rows] == ["2025-01-05", "2025-01-05", "None", "None", "None"]
    assert [r["t"] for r in rows] == [True, True, False, False, False]
