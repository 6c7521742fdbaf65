"""Text snippets for reference SQL (DuckDB dialect) that restate the parsing rules of `parsing.py`.

The reference SQL constants beside each job state what the job returns in
plain SQL, as an independent check of the DataFrame code.
"""

from __future__ import annotations


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def strict_num(x: str, infinity: bool = True) -> str:
    t = strip(x)
    inf = (
        f" WHEN regexp_full_match(lower({t}), '-(inf|infinity)') THEN CAST('-inf' AS DOUBLE)"
        f" WHEN regexp_full_match(lower({t}), '\\+?(inf|infinity)') THEN CAST('inf' AS DOUBLE)"
        if infinity
        else ""
    )
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN CAST({t} AS DOUBLE){inf} END)"
    )


def lenient_num(x: str) -> str:
    t = strip(x)
    return f"coalesce({strict_num(x)}, CASE WHEN regexp_full_match(lower({t}), '[+-]?nan') THEN CAST('nan' AS DOUBLE) END, 0.0)"


def parse_day(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(try_strptime({x}, '%Y-%m-%d') AS DATE)"
        f" WHEN regexp_full_match({x}, '[0-9]{{8}}') THEN TRY_CAST(try_strptime({x}, '%Y%m%d') AS DATE) END)"
    )


def truthy(x: str) -> str:
    return f"coalesce(lower({strip(x)}) IN ('1', 'true', 'yes', 'y', 'holiday'), false)"


def pairs(cols: str = "f.run_id, f.split, f.sku, f.store, f.ds", number=strict_num, drop_null: bool = True) -> str:
    """Forecast-actual pairs on exact sku, store, ds text as a sub-select with `actual` and `prediction`."""
    where = " WHERE prediction IS NOT NULL AND actual IS NOT NULL" if drop_null else ""
    return (
        f"(SELECT * FROM (SELECT {cols}, {number('f.prediction')} AS prediction, {number('a.actual')} AS actual "
        f"FROM forecasts f JOIN actuals a ON f.sku = a.sku AND f.store = a.store AND f.ds = a.ds){where})"
    )


def base_actuals() -> str:
    """Current typed actual per trimmed (sku, store) and parsed day: latest load, then larger actual."""
    return f"""(SELECT sku, store, day, actual, is_holiday, is_peak_day, is_long_tail, history_days, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY sku, store, day ORDER BY loaded_at DESC, (actual IS NOT NULL) DESC,
    actual DESC, is_holiday DESC, is_peak_day DESC, is_long_tail DESC, history_days DESC NULLS LAST) AS rn
  FROM (SELECT {strip('sku')} AS sku, {strip('store')} AS store, {parse_day('ds')} AS day,
    {strict_num('actual', infinity=False)} AS actual, {truthy('is_holiday')} AS is_holiday,
    {truthy('is_peak_day')} AS is_peak_day, {truthy('is_long_tail')} AS is_long_tail,
    CASE WHEN regexp_full_match({strip('history_days')}, '[+-]?[0-9]+') THEN TRY_CAST({strip('history_days')} AS INTEGER) END AS history_days,
    loaded_at FROM actuals) t WHERE day IS NOT NULL) r WHERE rn = 1)"""
