"""DuckDB reference queries for the expected output of the streaming jobs after all input is processed."""

from panelkit.plans.audit_sql import ENTRIES
from panelkit.plans.house_prices_sql import CURRENT_FIGURES, INDEX_GROWTH, SEGMENT_KEY
from panelkit.plans.rates_sql import CHANGE_EVENTS, QUARTERLY_LEVELS, RATE_FACTS

INGEST_TOTALS = f"""
SELECT snapshot_tag,
       CASE WHEN series_id IS NULL THEN 'no_series' WHEN date IS NULL THEN 'bad_date'
            ELSE 'accepted' END AS status,
       count(*) AS row_count, count(rate) AS rate_count, sum(rate) AS rate_sum
FROM ({RATE_FACTS}) GROUP BY ALL"""

RATE_EVENTS = f"SELECT * EXCLUDE (dataset) FROM ({CHANGE_EVENTS})"

QUARTERLY_RATES = QUARTERLY_LEVELS

HEADLINES = f"""
SELECT {SEGMENT_KEY}, snapshot_tag, quarter, hpi_index, hpi_sa_index, hpi_qoq_pct, hpi_yoy_pct
FROM ({INDEX_GROWTH}) JOIN (SELECT DISTINCT {SEGMENT_KEY}, snapshot_tag FROM ({CURRENT_FIGURES}))
USING ({SEGMENT_KEY})
QUALIFY quarter = max(quarter) OVER (PARTITION BY {SEGMENT_KEY})"""

DAILY_HEALTH = f"""
SELECT logged_at::DATE AS log_date, stage, count(*) AS entries,
       count(*) FILTER (warning_count > 0) AS warned_entries,
       count(*) FILTER (NOT parquet_written) AS parquet_missing, max(logged_at) AS last_logged_at
FROM ({ENTRIES}) GROUP BY ALL"""
