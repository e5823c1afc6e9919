"""The refreshed mart in DuckDB SQL, as a comparison of two full builds."""

from panelkit.plans.house_prices_sql import SEGMENT_KEY
from panelkit.plans.panel_sql import MART, build_filtered_mart_sql

REFRESHED_MART = f"""
SELECT {SEGMENT_KEY}, quarter, quarter_start, hpi_index, hpi_sa_index, cpi_index, policy_rate_end,
       hpi_qoq_pct, hpi_yoy_pct, real_hpi_proxy, real_hpi_proxy_yoy_pct,
       CASE WHEN existed IS NULL THEN 'new'
            WHEN hpi_index IS DISTINCT FROM plain OR hpi_sa_index IS DISTINCT FROM adjusted
            THEN 'revised' ELSE 'same' END AS index_change
FROM ({MART}) LEFT JOIN (
    SELECT {SEGMENT_KEY}, quarter, true AS existed, hpi_index AS plain, hpi_sa_index AS adjusted
    FROM ({build_filtered_mart_sql("snapshot_tag < '20251201_0000'")})) USING ({SEGMENT_KEY}, quarter)"""
