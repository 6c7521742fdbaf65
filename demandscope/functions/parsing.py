"""Column expressions that turn raw text fields into typed values.

Every table this library reads arrives as text written by other tools: numbers
padded with spaces, `nan` and `n/a` markers, dates in two layouts, yes/no flags
spelled a dozen ways.  The helpers here keep that parsing inside Catalyst
(regular expressions and casts only), so it runs in whole-stage codegen and
filters built on it push down to the scan where Spark allows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() and the `\s` class of Python's `re`
# understand it: ASCII space and controls, the information separators, NEL,
# no-break space, Ogham space, the U+2000 block, line and paragraph separators,
# narrow no-break space, medium mathematical space and the ideographic space.
WS = (
    r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# A word character in the Unicode sense (letters, digits of any script, underscore).
WORD = r"[\p{L}\p{N}_]"

DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INFINITY_RE = r"(?i)^[+-]?(inf|infinity)$"
NAN_RE = r"(?i)^[+-]?nan$"
INTEGER_RE = r"^[+-]?[0-9]+$"

# Text that counts as a true flag after trimming and lower-casing.
TRUE_WORDS = ["1", "true", "yes", "y", "holiday"]


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The same white space as literal characters, for the regex-free trim below.
WS_CHARS = (
    "\t\n\x0b\x0c\r \x1c\x1d\x1e\x1f\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space (Unicode aware, like str.strip())."""
    return F.btrim(col_of(c), F.lit(WS_CHARS))


def strict_number(c: str | Column, *, allow_infinity: bool = True) -> Column:
    """Trimmed decimal or exponent text with optional sign as a double, else NULL.

    `nan` in any case, empty text, thousands separators and words give NULL.
    `inf` / `infinity` give an infinite value unless `allow_infinity` is off.
    """
    t = strip_ws(c)
    out = F.when(t.rlike(DECIMAL_RE), t.try_cast("double"))
    if allow_infinity:
        out = out.when(
            t.rlike(INFINITY_RE),
            F.when(t.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))),
        )
    return out


def number_or_nan(c: str | Column) -> Column:
    """Number where text parses, NaN for `nan`, and NULL for anything else."""
    return F.coalesce(strict_number(c), F.when(strip_ws(c).rlike(NAN_RE), F.lit(float("nan"))))


def lenient_number(c: str | Column) -> Column:
    """Number where text parses, NaN for `nan`, and 0.0 for anything else (NULL included)."""
    return F.coalesce(number_or_nan(c), F.lit(0.0))


def integer_text(c: str | Column) -> Column:
    """Trimmed integer text as an int, else NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(INTEGER_RE), t.try_cast("int"))


def parse_day(c: str | Column) -> Column:
    """A date from `yyyy-MM-dd` or `yyyyMMdd` text; anything else (or an impossible date) is NULL."""
    c = col_of(c)
    return (
        F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))
        .when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))
    )


def is_weekend(c: str | Column) -> Column:
    """Whether a day in text is a Saturday or Sunday; NULL if it is no date."""
    return F.dayofweek(parse_day(c)).isin(1, 7)


def truthy(c: str | Column) -> Column:
    """Boolean-ish text: true for 1, true, yes, y or holiday after trim and lower-case; else false."""
    return F.coalesce(F.lower(strip_ws(c)).isin(TRUE_WORDS), F.lit(False))


def is_nan_safe(c: Column) -> Column:
    return F.coalesce(F.isnan(c), F.lit(False))


def sign_of(e: Column) -> Column:
    """-1, 0 or 1 with NaN and NULL mapped to 0 (Spark orders NaN above every number)."""
    return F.when(is_nan_safe(e) | e.isNull(), F.lit(0)).when(e > 0, 1).when(e < 0, -1).otherwise(0)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL (never raises under ANSI mode)."""
    return F.when(den != 0, num / den)


def drop_leading_dot_slash(c: str | Column) -> Column:
    return F.regexp_replace(col_of(c), r"^\./", "")


def with_fenced_columns(df, cols: dict):
    """Add computed columns behind a generator node.

    Catalyst inlines projected expressions into every filter and projection
    that uses them; for large expressions (JSON parsing, regular expression
    cascades) that multiplies the work and the generated code.  Producing the
    columns through `inline(array(struct(...)))` evaluates them once per row
    and keeps later filters above that point.
    """
    s = F.struct(*[c.alias(n) for n, c in cols.items()])
    return df.select("*", F.inline(F.array(s)))
