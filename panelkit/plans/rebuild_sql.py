"""The control totals of a rebuild in DuckDB SQL."""

from panelkit.plans.house_prices_sql import SEGMENT_KEY
from panelkit.plans.panel_sql import MART

CONTROL_TOTALS = f"""
SELECT count(*) AS row_count, count(DISTINCT row({SEGMENT_KEY})) AS segment_count,
       min(quarter_start) AS min_quarter_start, max(quarter_start) AS max_quarter_start,
       count(*) - count(cpi_index) AS missing_cpi_rows, sum(hpi_index) AS hpi_index_sum,
       sum(real_hpi_proxy) AS real_hpi_proxy_sum, sum(policy_rate_end) AS policy_rate_end_sum
FROM ({MART})"""
