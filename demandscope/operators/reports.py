"""Rules for written reports: what they must not claim, and what each suggestion must name."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ReportRules(NamedTuple):
    """A suggestion is the text under a heading of `level` whose first word is `heading`, up to the next such heading."""

    heading: str
    level: int
    marks: Sequence[str]  # every suggestion has all of these
    never: Sequence[str]  # no document has any of these
    notice: str  # a diagnostic report, one without full metrics, has this


def _texts(values: Sequence[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def suggestions(text: Column, rules: ReportRules) -> Column:
    """The suggestions of a document as an array of texts; a document without a heading is one suggestion."""
    lines = F.split(text, "\n")
    opens = F.transform(lines, lambda line: F.startswith(line, F.lit("#" * rules.level + " ")) & (F.split(F.btrim(line), r"[ \t]+")[1] == rules.heading))
    starts = F.filter(F.sequence(F.lit(1), F.size(lines)), lambda i: F.coalesce(F.get(opens, i - 1), F.lit(False)))
    ends = F.concat(F.slice(starts, F.lit(2), F.greatest(F.size(starts), F.lit(1))), F.array(F.size(lines) + 1))
    blocks = F.transform(starts, lambda start, i: F.array_join(F.slice(lines, start, F.get(ends, i) - start), "\n"))
    return F.when(F.size(starts) > 0, blocks).otherwise(F.array(text))


def report_checks(documents: DataFrame, rules: ReportRules) -> DataFrame:
    """Each of `documents` (`snapshot`, `path`, `mode`, `is_report`, `content`) with what is wrong in it.

    `forbidden` lists phrases, `missing_marks` the number of a suggestion with the mark that it lacks.  `notice_missing` is
    true for a report in diagnostic mode that doesn't state its limits.
    """
    text, diagnostic = F.col("content"), F.coalesce(F.col("mode") == "diagnostic", F.lit(False))
    blocks = suggestions(text, rules)
    lacking = F.transform(blocks, lambda b, i: F.transform(F.filter(_texts(rules.marks), lambda m: ~F.contains(b, m)), lambda m: F.struct((i + 1).alias("block"), m.alias("mark"))))
    checked = documents.select(
        "snapshot",
        "path",
        "mode",
        F.size(blocks).alias("blocks"),
        F.filter(_texts(rules.never), lambda phrase: F.contains(text, phrase)).alias("forbidden"),
        F.flatten(lacking).alias("missing_marks"),
        (diagnostic & F.col("is_report") & ~F.contains(text, F.lit(rules.notice))).alias("notice_missing"),
    )
    return checked.withColumn("passed", (F.size("forbidden") == 0) & (F.size("missing_marks") == 0) & ~F.col("notice_missing"))
