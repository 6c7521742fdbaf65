"""Card payload commands, copy / publish spec lists, whole-text reads and the empty-pairing guard."""

import json
import os
import tempfile

import pytest

from demandscope.operators.reviews import card_payload_commands


def test_card_payloads(spark):
    # Made-up card callbacks for the test.
    rows = [
        json.dumps({"action": {"value": {"command": "/retry-stage", "trial_id": "trial_001", "phase": "report"}, "form_value": {"suggestion": " report "}}}),
        json.dumps({"action": {"value": {"command": "keep", "trial_id": "trial_002"}, "form_value": {"suggestion": "try tweedie"}}}),
        json.dumps({"action": {"value": {"command": "/stop"}}}),
        "not json",
    ]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "i int, payload string")
    got = {r["i"]: (r["action"], r["phase"], r["supplement"], r["trial_id"]) for r in card_payload_commands(df).collect()}
    assert got[0] == ("retry-stage", "report", None, "trial_001")
    assert got[1] == ("keep", None, "try tweedie", "trial_002")
    assert got[2] == ("stop", None, None, "")
    assert got[3] == ("supplement", None, None, "")
