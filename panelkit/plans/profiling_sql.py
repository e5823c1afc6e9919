"""Exact data profiling queries in DuckDB SQL."""

from panelkit.plans.consumer_prices_sql import ANNUAL_FACTS
from panelkit.plans.house_prices_sql import INDEX_FACTS
from panelkit.plans.rates_sql import CHANGE_EVENTS, RATE_FACTS

MEASURE_VALUES = f"""
SELECT 'hpi' AS measure, value FROM ({INDEX_FACTS})
UNION ALL SELECT 'cpi', value FROM ({ANNUAL_FACTS})
UNION ALL SELECT 'rate', rate FROM ({RATE_FACTS})
UNION ALL SELECT 'rate_delta', delta_rate FROM ({CHANGE_EVENTS})"""

VALUE_CHECKS = f"""
WITH measured AS (SELECT *, true AS present FROM ({MEASURE_VALUES})),
fences AS (
    SELECT measure, count(present) - count(value) AS missing_count,
           count(*) FILTER (value < 0) AS negative_count, min(value) AS min_value,
           max(value) AS max_value, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
           q3 - q1 AS iqr, q1 - 3 * iqr AS fence_low, q3 + 3 * iqr AS fence_high
    FROM (SELECT unnest(['hpi', 'cpi', 'rate', 'rate_delta']) AS measure)
    LEFT JOIN measured USING (measure) GROUP BY measure)
SELECT *, (SELECT sum((value NOT BETWEEN fence_low AND fence_high)::INT)::BIGINT
           FROM measured WHERE measured.measure = fences.measure) AS outlier_count
FROM fences"""

FEED_COVERAGE = f"""
SELECT series_id, count(*) AS row_count, count(DISTINCT snapshot_tag) AS snapshots,
       count(*) - count(rate) AS missing_rates, count(date) / count(*) AS date_parse_rate,
       count(DISTINCT date) AS distinct_dates, min(date) AS min_date, max(date) AS max_date,
       nullif(max(gap), 0)::INT AS longest_gap_days
FROM (SELECT *, date - lag(date) OVER (PARTITION BY series_id ORDER BY date) AS gap FROM ({RATE_FACTS}))
GROUP BY series_id"""

EXACT_CARDINALITY = f"""
SELECT coalesce(year(date)::VARCHAR, 'all') AS period, count(*) AS row_count,
       count(DISTINCT series_id) AS series, count(DISTINCT (series_id, date)) AS observations
FROM ({RATE_FACTS}) WHERE series_id IS NOT NULL AND date IS NOT NULL GROUP BY ROLLUP (year(date))"""

DUPLICATE_OBSERVATIONS = f"""
SELECT snapshot_tag, series_id, date, count(*) AS n, count(DISTINCT rate) AS distinct_rates,
       min(rate) AS min_rate, max(rate) AS max_rate, distinct_rates > 1 AS conflicting
FROM ({RATE_FACTS}) GROUP BY snapshot_tag, series_id, date HAVING n > 1"""
