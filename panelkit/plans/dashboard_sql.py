"""DuckDB SQL queries for the dashboard extract and sheets."""

from panelkit.plans.house_prices_sql import INDEX_GROWTH, INDEX_LEVELS, SEGMENT_KEY
from panelkit.plans.panel_sql import MART

_YEAR = "make_date(year(quarter_start), 1, 1) AS year_start"
_DECADE = "(year(quarter_start) // 10 * 10)::INT"

EXTRACT = f"""
SELECT {SEGMENT_KEY}, quarter, quarter_start, hpi_index, hpi_sa_index, quarter_start AS quarter_label,
       {_DECADE} AS decade, cpi_index IS NULL AS cpi_missing,
       quarter_start = max(quarter_start) OVER () AS is_latest_quarter,
       hpi_qoq_pct / 100 AS hpi_qoq_fraction, hpi_yoy_pct / 100 AS hpi_yoy_fraction,
       policy_rate_end / 100 AS policy_rate_fraction,
       stddev_samp(hpi_qoq_pct) OVER (PARTITION BY {_DECADE}) AS decade_qoq_volatility
FROM ({MART})"""

TREND_SHEET = f"""
SELECT {_YEAR}, sum(hpi_index) AS hpi_index_sum, sum(hpi_sa_index) AS hpi_sa_index_sum,
       count(hpi_index) AS hpi_index_count, count(hpi_sa_index) AS hpi_sa_index_count
FROM ({INDEX_LEVELS}) GROUP BY ALL"""

GROWTH_SHEET = f"""
SELECT {_YEAR}, {_DECADE} AS decade, sum(hpi_qoq_pct) / 100 AS qoq_fraction_sum,
       sum(hpi_yoy_pct) / 100 AS yoy_fraction_sum, count(hpi_qoq_pct) AS qoq_count,
       count(hpi_yoy_pct) AS yoy_count
FROM ({INDEX_GROWTH}) GROUP BY ALL"""

RATE_CONTEXT_SHEET = f"""
SELECT {_YEAR}, count(*) AS row_count, sum(hpi_index) AS hpi_index_sum,
       sum(policy_rate_end) AS policy_rate_end_sum, count(policy_rate_end) AS policy_rate_end_count
FROM ({MART}) GROUP BY ALL"""

VOLATILITY_BY_DECADE = f"""
SELECT {_DECADE} AS decade, stddev_samp(hpi_qoq_pct) AS qoq_volatility,
       count(hpi_qoq_pct) AS qoq_count
FROM ({INDEX_GROWTH}) GROUP BY ALL"""

OVERVIEW_TILES = f"""
SELECT max(quarter_start) AS quarter_start, count(*) AS segments, sum(hpi_index) AS hpi_index_sum,
       sum(hpi_yoy_pct) / 100 AS yoy_fraction_sum, sum(hpi_qoq_pct) / 100 AS qoq_fraction_sum,
       avg(policy_rate_end) / 100 AS policy_rate_fraction_avg
FROM (FROM ({MART}) QUALIFY quarter_start = max(quarter_start) OVER ())"""
