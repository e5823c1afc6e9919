"""DuckDB SQL for the mart's data quality checks, export and point-in-time queries."""

from panelkit.plans import mart
from panelkit.plans.house_prices_sql import SEGMENT_KEY
from panelkit.plans.panel_sql import MART, build_filtered_mart_sql

_COMPARABLE_FILTER = (
    "FILTER (hpi_qoq_pct IS NOT NULL AND hpi_index_qoq_pct_part2 IS NOT NULL)"
)

MART_SUMMARY = f"""
SELECT count(*) AS row_count, count(DISTINCT row({SEGMENT_KEY})) AS segment_count,
       min(quarter_start) AS min_quarter_start, max(quarter_start) AS max_quarter_start
FROM ({MART})"""

MART_CHECKS = f"""
SELECT count(*) AS row_count, count(DISTINCT row({SEGMENT_KEY})) AS segment_count,
       count(DISTINCT quarter) AS quarter_count,
       count(DISTINCT row({SEGMENT_KEY}, quarter)) AS distinct_key_count,
       row_count - distinct_key_count AS duplicate_key_rows,
       count(*) - count(boligtype_code) AS missing_boligtype_code,
       count(*) - count(nullif(trim(quarter), '')) AS missing_quarter,
       count(*) - count(quarter_start) AS missing_quarter_start,
       count(*) - count(hpi_index) AS missing_hpi_index,
       count(*) - count(cpi_index) AS missing_cpi_index,
       count(*) FILTER (hpi_index <= 0) AS nonpositive_hpi_index_rows,
       count(*) FILTER (cpi_index <= 0) AS nonpositive_cpi_index_rows,
       max(abs(hpi_qoq_pct - hpi_index_qoq_pct_part2)) {_COMPARABLE_FILTER} AS max_abs_diff_hpi_qoq_pct,
       max(abs(hpi_yoy_pct - hpi_index_yoy_pct_part2)) {_COMPARABLE_FILTER} AS max_abs_diff_hpi_yoy_pct,
       max(abs(real_hpi_proxy - real_hpi_proxy_part2)) {_COMPARABLE_FILTER} AS max_abs_diff_real_hpi_proxy,
       count(*) - count(hpi_sa_index) AS hpi_sa_index_null_rows,
       count(*) - count(hpi_sa_qoq_pct) AS hpi_sa_qoq_pct_null_rows,
       count(*) - count(hpi_sa_yoy_pct) AS hpi_sa_yoy_pct_null_rows
FROM ({MART})"""

NUMBERED_EXPORT = f"""
SELECT row_number() OVER (ORDER BY {SEGMENT_KEY}, quarter_start) AS row_position, {SEGMENT_KEY}, quarter,
       quarter_start, hpi_index, cpi_index, policy_rate_end, hpi_yoy_pct, real_hpi_proxy
FROM ({MART})"""

MART_AT_NEW_YEAR_2025 = f"""
SELECT {SEGMENT_KEY}, quarter, quarter_start, hpi_index, hpi_sa_index, cpi_index, policy_rate_avg,
       policy_rate_end, hpi_qoq_pct, hpi_yoy_pct, real_hpi_proxy, real_hpi_proxy_yoy_pct
FROM ({build_filtered_mart_sql("snapshot_tag <= '20250101_0000'")})"""

REAL_GROWTH_BY_TYPE = f"WITH {mart.MART} AS ({MART}) {mart.REAL_GROWTH_BY_TYPE}"
