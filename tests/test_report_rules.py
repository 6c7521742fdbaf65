"""Report rules on short documents made up for the tests."""

from demandscope.operators.reports import ReportRules, report_checks

RULES = ReportRules("Advice", 2, ["Why:", "Do:"], ["surely"], "No metrics here.")


def check(spark, *documents):
    table = spark.createDataFrame([("s", str(i), *d) for i, d in enumerate(documents)], "snapshot string, path string, mode string, is_report boolean, content string")
    return [(r.blocks, r.forbidden, [tuple(m) for m in r.missing_marks], r.notice_missing, r.passed) for r in report_checks(table, RULES).orderBy("path").collect()]


def test_every_suggestion_needs_its_marks(spark):
    good = "# Title\nIntro\n## Advice 1: more data\nWhy: x\nDo: y\n## Advice  2: less\nDo: z\nWhy: it\n"
    poor = "## Advice 1\nWhy: x\n### Advice 9\nDo: y\n## Advice 2\nDo: z, surely\n## Other\n## Advisory\nWhy not\n##\n"
    assert check(spark, ("full", False, good), ("full", False, poor), (None, False, "Why: no heading"), ("full", True, "")) == [
        (2, [], [], False, True),
        (2, ["surely"], [(2, "Why:")], False, False),
        (1, [], [(1, "Do:")], False, False),
        (1, [], [(1, "Why:"), (1, "Do:")], False, False),
    ]


def test_only_diagnostic_reports_need_the_notice(spark):
    text = "Why: x Do: y"
    rows = check(spark, ("diagnostic", True, text), ("diagnostic", True, f"{text}\nNo metrics here."), ("diagnostic", False, text), ("full", True, text))
    assert [r[3:] for r in rows] == [(True, False), (False, True), (False, True), (False, True)]
