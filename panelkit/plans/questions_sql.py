"""The analyst questions in DuckDB SQL."""

from panelkit.functions.parsing_sql import pearson
from panelkit.plans.house_prices_sql import SEGMENT_WINDOW, INDEX_GROWTH, SEGMENT_KEY
from panelkit.plans.panel_sql import MART

_KEY = f"{SEGMENT_KEY}, quarter, quarter_start"


def _top_k_sql(
    source_sql: str, columns: str, order_col: str, direction: str, k: int
) -> str:
    return f"""
    SELECT (row_number() OVER (ORDER BY {order_col} {direction}, quarter_start, {SEGMENT_KEY}))::INT AS rank,
           {_KEY}, {columns}
    FROM ({source_sql}) WHERE {order_col} IS NOT NULL QUALIFY rank <= {k}"""


LATEST_HEADLINE = f"""
SELECT {_KEY}, hpi_index, hpi_qoq_pct, hpi_yoy_pct, policy_rate_end, policy_rate_avg, cpi_index,
       real_hpi_proxy
FROM ({MART}) QUALIFY row_number() OVER (ORDER BY quarter DESC, {SEGMENT_KEY}) = 1"""

_QOQ_COLUMNS = "hpi_index, hpi_qoq_pct, policy_rate_end, policy_delta_sum"
_YOY_COLUMNS = "hpi_index, hpi_yoy_pct, policy_rate_end, cpi_index"
HIGHEST_QOQ = _top_k_sql(MART, _QOQ_COLUMNS, "hpi_qoq_pct", "DESC", 5)
LOWEST_QOQ = _top_k_sql(MART, _QOQ_COLUMNS, "hpi_qoq_pct", "ASC", 5)
HIGHEST_YOY = _top_k_sql(MART, _YOY_COLUMNS, "hpi_yoy_pct", "DESC", 5)
LOWEST_YOY = _top_k_sql(MART, _YOY_COLUMNS, "hpi_yoy_pct", "ASC", 5)

VOLATILITY = f"""
SELECT {_KEY}, hpi_qoq_pct,
       list_stddev_samp((list(hpi_qoq_pct) OVER {SEGMENT_WINDOW})[-8:]) AS qoq_std_8q
FROM ({INDEX_GROWTH}) WHERE hpi_qoq_pct IS NOT NULL"""

MOST_VOLATILE = _top_k_sql(
    VOLATILITY, "hpi_qoq_pct, qoq_std_8q", "qoq_std_8q", "DESC", 10
)

MART_WITH_RATE_CHANGE = f"""
SELECT *, policy_rate_end - lag(policy_rate_end) OVER {SEGMENT_WINDOW} AS rate_change FROM ({MART})"""

TIGHTENING_COUNTS = """
    count(hpi_qoq_pct) FILTER (rate_change > 0) AS n_tightening_quarters,
    count(*) FILTER (rate_change > 0 AND hpi_qoq_pct < 0) AS n_tightening_and_negative_qoq"""

COINCIDENCE = f"""
SELECT *, (20000 * n_tightening_and_negative_qoq + n_tightening_quarters)
          // nullif(2 * n_tightening_quarters, 0) / 100 AS pct_tightening_quarters_with_negative_qoq
FROM (SELECT count(rate_change + hpi_qoq_pct) AS n_quarters_with_policy_delta, {TIGHTENING_COUNTS}
      FROM ({MART_WITH_RATE_CHANGE}))"""

RATE_CORRELATION = f"""
SELECT count(policy_rate_end + hpi_yoy_pct) AS pairs,
       {pearson("policy_rate_end", "hpi_yoy_pct")} AS corr_policy_end_vs_hpi_yoy
FROM ({MART})"""

ROWS_WITHOUT_CPI = f"""
SELECT {_KEY}, hpi_index, cpi_index, cpi_method, real_hpi_proxy, real_hpi_proxy_yoy_pct
FROM ({MART}) WHERE cpi_index IS NULL"""
