"""DuckDB SQL versions of the segment reports."""

from panelkit.functions.parsing_sql import growth
from panelkit.plans.house_prices_sql import (
    SEGMENT_WINDOW,
    INDEX_GROWTH,
    INDEX_LEVELS,
    SEGMENT_KEY,
)
from panelkit.plans.panel_sql import MART

COVERAGE = f"""
WITH levels AS ({INDEX_LEVELS})
SELECT {SEGMENT_KEY}, count(*) AS n_quarters, min(quarter_start) AS min_quarter_start,
       max(quarter_start) AS max_quarter_start,
       date_diff('quarter', min_quarter_start, max_quarter_start) + 1 - n_quarters AS missing_quarters,
       count(*) = (SELECT count(DISTINCT quarter) FROM levels) AS complete,
       count(*) - count(hpi_index) AS hpi_index_null_rows,
       count(*) - count(hpi_sa_index) AS hpi_sa_index_null_rows,
       min(quarter_start) FILTER (hpi_sa_index IS NOT NULL) AS first_sa_quarter_start
FROM levels GROUP BY {SEGMENT_KEY}"""


def _differs(variant: str) -> str:
    return f"""(strict_yoy_pct IS NULL) <> ({variant}_yoy_pct IS NULL)
        OR coalesce(abs(strict_yoy_pct - {variant}_yoy_pct) > 1e-9, false) AS {variant}_differs"""


GROWTH_MISMATCHES = f"""
WITH mart AS ({MART}),
year_before AS (
    SELECT {SEGMENT_KEY}, (quarter_start + INTERVAL 1 YEAR)::DATE AS quarter_start, hpi_index AS base
    FROM mart)
FROM (SELECT {SEGMENT_KEY}, quarter, hpi_yoy_pct AS strict_yoy_pct,
             hpi_index_yoy_pct_part2 AS filled_yoy_pct,
             {growth("hpi_index", "base")} AS calendar_yoy_pct,
             {_differs("filled")}, {_differs("calendar")}
      FROM mart LEFT JOIN year_before USING ({SEGMENT_KEY}, quarter_start))
WHERE filled_differs OR calendar_differs"""


def _rebase_to_2015_sql(value_col: str) -> str:
    return f"""100 * {value_col} / nullif(
        avg({value_col}) FILTER (quarter LIKE '2015%') OVER (PARTITION BY {SEGMENT_KEY}), 0)"""


REBASED_TO_2015 = f"""
SELECT {SEGMENT_KEY}, quarter, real_hpi_proxy, {_rebase_to_2015_sql("hpi_index")} AS nominal_rebased,
       {_rebase_to_2015_sql("real_hpi_proxy")} AS real_rebased
FROM ({MART})"""

YEARLY_MEANS = f"""
SELECT {SEGMENT_KEY}, year(quarter_start)::INT AS year, count(*)::INT AS quarters,
       avg(hpi_index) AS hpi_index_avg, avg(hpi_sa_index) AS hpi_sa_index_avg,
       avg(hpi_qoq_pct) AS hpi_qoq_pct_avg, avg(hpi_yoy_pct) AS hpi_yoy_pct_avg,
       avg(real_hpi_proxy) AS real_hpi_proxy_avg, avg(policy_rate_end) AS policy_rate_end_avg
FROM ({MART}) GROUP BY ALL"""

GROWTH_EXTREMES = f"WITH growth AS ({INDEX_GROWTH})" + " UNION ALL ".join(
    f"""
    SELECT {SEGMENT_KEY}, '{measure}' AS measure, '{side}' AS side,
           (row_number() OVER (PARTITION BY {SEGMENT_KEY}
                               ORDER BY hpi_{measure}_pct {direction}, quarter))::INT AS rank,
           quarter, hpi_{measure}_pct AS growth_pct
    FROM growth WHERE hpi_{measure}_pct IS NOT NULL QUALIFY rank <= 5"""
    for measure in ("qoq", "yoy")
    for side, direction in (("top", "DESC"), ("bottom", "ASC"))
)

REGIME_SPELLS = f"""
WITH marked AS (
    SELECT *, if(hpi_yoy_pct < 0, 'decline', 'growth') AS regime,
           coalesce((hpi_yoy_pct < 0) <> (lag(hpi_yoy_pct) OVER w < 0)
                    OR date_diff('quarter', lag(quarter_start) OVER w, quarter_start) > 1,
                    true) AS starts
    FROM ({INDEX_GROWTH}) WHERE hpi_yoy_pct IS NOT NULL WINDOW w AS {SEGMENT_WINDOW})
SELECT {SEGMENT_KEY}, start_quarter, max(quarter) AS end_quarter, regime, count(*)::INT AS quarters,
       avg(hpi_yoy_pct) AS mean_yoy_pct, min(hpi_yoy_pct) AS min_yoy_pct,
       max(hpi_yoy_pct) AS max_yoy_pct
FROM (SELECT *, max(quarter) FILTER (starts) OVER {SEGMENT_WINDOW} AS start_quarter FROM marked)
GROUP BY ALL"""

DRAWDOWNS = f"""
WITH prices AS (
    SELECT *, max(hpi_index) OVER {SEGMENT_WINDOW} AS peak FROM ({INDEX_LEVELS}) WHERE hpi_index > 0),
troughs AS (
    SELECT DISTINCT ON ({SEGMENT_KEY}) {SEGMENT_KEY}, peak AS peak_index, quarter AS trough_quarter,
           hpi_index AS trough_index, {growth("hpi_index", "peak")} AS drawdown_pct
    FROM prices WHERE drawdown_pct < 0 ORDER BY drawdown_pct, quarter)
SELECT {SEGMENT_KEY},
       max(quarter) FILTER (quarter < trough_quarter AND hpi_index = peak_index) AS peak_quarter,
       peak_index, trough_quarter, trough_index, drawdown_pct,
       min(quarter) FILTER (quarter > trough_quarter AND hpi_index >= peak_index) AS recovery_quarter
FROM troughs JOIN prices USING ({SEGMENT_KEY}) GROUP BY ALL"""

GROWTH_VS_TOTALS = f"""
WITH growth AS (FROM ({INDEX_GROWTH}) WHERE hpi_yoy_pct IS NOT NULL)
SELECT {SEGMENT_KEY}, quarter, hpi_yoy_pct,
       hpi_yoy_pct - (SELECT t.hpi_yoy_pct FROM growth t WHERE t.boligtype_code = 0
                      AND t.region_code = g.region_code AND t.quarter = g.quarter) AS vs_region_total,
       hpi_yoy_pct - (SELECT c.hpi_yoy_pct FROM growth c WHERE c.region_code = '0'
                      AND c.boligtype_code = g.boligtype_code AND c.quarter = g.quarter) AS vs_country,
       row_number() OVER (peers ORDER BY hpi_yoy_pct DESC, region_code) AS region_rank,
       count(*) OVER peers AS regions
FROM growth g WHERE region_code <> '0' WINDOW peers AS (PARTITION BY boligtype_code, quarter)"""
