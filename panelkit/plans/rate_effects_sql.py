"""The rate effect analyses in DuckDB SQL, computed over explicit observation pairs."""

from panelkit.functions.parsing_sql import pearson, quarter_of
from panelkit.plans.house_prices_sql import INDEX_GROWTH, SEGMENT_KEY
from panelkit.plans.questions_sql import MART_WITH_RATE_CHANGE, TIGHTENING_COUNTS
from panelkit.plans.rates_sql import CHANGE_EVENTS, DOMINANT_SERIES, QUARTERLY_LEVELS

_RATE_VARIES = "count(DISTINCT policy_rate_end) FILTER (hpi_yoy_pct IS NOT NULL) > 1"

SENSITIVITY = f"""
SELECT {SEGMENT_KEY}, count(policy_rate_end + hpi_yoy_pct) AS pairs,
       CASE WHEN {_RATE_VARIES} THEN regr_slope(hpi_yoy_pct, policy_rate_end) END AS slope,
       CASE WHEN {_RATE_VARIES} THEN regr_intercept(hpi_yoy_pct, policy_rate_end) END AS intercept,
       {pearson("policy_rate_end", "hpi_yoy_pct")} AS correlation, {TIGHTENING_COUNTS}
FROM ({MART_WITH_RATE_CHANGE}) GROUP BY {SEGMENT_KEY}"""

LAGGED_CORRELATIONS = f"""
WITH market AS (
    SELECT *, unnest(range(9))::INT AS lag_quarters
    FROM (SELECT quarter_start, avg(hpi_yoy_pct) AS market_pct FROM ({INDEX_GROWTH}) GROUP BY ALL))
SELECT series_id, lag_quarters, count(*) AS pairs,
       {pearson("policy_rate_end", "market_pct")} AS correlation
FROM ({QUARTERLY_LEVELS}) JOIN market
  ON quarter = {quarter_of("quarter_start - to_quarters(lag_quarters)")}
WHERE policy_rate_end IS NOT NULL AND market_pct IS NOT NULL GROUP BY series_id, lag_quarters"""

EVENT_STUDY = f"""
WITH moves AS (
    SELECT *, unnest(range(-4, 9))::INT AS offset_quarters
    FROM ({CHANGE_EVENTS}) JOIN ({DOMINANT_SERIES}) USING (series_id))
SELECT if(delta_rate > 0, 'rise', 'cut') AS direction, offset_quarters, boligtype_code,
       count(*) AS pairs, count(DISTINCT change_date) AS events, avg(hpi_qoq_pct) AS mean_qoq_pct,
       avg((hpi_qoq_pct < 0)::INT) AS falling_share
FROM moves JOIN ({INDEX_GROWTH})
  ON quarter_start = date_trunc('quarter', change_date) + to_quarters(offset_quarters)
WHERE hpi_qoq_pct IS NOT NULL GROUP BY ALL"""
