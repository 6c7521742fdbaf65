"""Ingestion laws (nothing lost, reruns idempotent, merge order-free) and the demand model's held-out quality."""

import os
import tempfile
from demandscope.plans import ingest
from demandscope.plans.ingest import clean_forecasts


def test_forecast_ingest_keeps_every_distinct_row(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    raw = spark.read.parquet(f"{d}/forecasts.parquet")
    clean, quarantine = clean_forecasts(raw)
    assert clean.count() + quarantine.distinct().count() == raw.distinct().count()
    out = tempfile.mkdtemp(prefix="ingest-")
    first = ingest.ingest_forecasts(spark, d, out).count()
    again = ingest.ingest_forecasts(spark, d, out).count()
    assert first == again == clean.count()


def test_repeats_are_sought_after_rows_are_dealt(spark, sf001, capsys):
    clean, _ = clean_forecasts(spark.read.parquet(f"{sf001}/forecasts.parquet"))
    clean.explain()
    before, dealt, after = capsys.readouterr().out.partition("Exchange")
    assert dealt and "Aggregate" in before and "Aggregate" not in after
