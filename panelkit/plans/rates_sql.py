"""The interest rate queries in DuckDB SQL."""

from panelkit.functions.parsing_sql import day, number, quarter_of

RATE_FACTS = f"""
SELECT 'policy_rate' AS dataset, snapshot_tag,
       instrument_type_code || '.' || tenor_code || '.' || unit_code || '.' || collection_code
           AS series_id,
       freq_code, freq_label, instrument_type_code, instrument_type_label, tenor_code, tenor_label,
       unit_code, unit_label, collection_code, collection_label,
       CASE WHEN regexp_full_match(decimals, ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(decimals AS BIGINT) END AS decimals,
       {day("time_period")} AS date, {number("obs_value")} AS rate
FROM rate_feed"""

_SNAPSHOT_RATES = f"""
SELECT series_id, date, min(rate) AS rate, snapshot_tag
FROM ({RATE_FACTS}) WHERE series_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL"""

CURRENT_RATES = f"""
SELECT *, min(snapshot_tag) OVER w AS first_tag FROM ({_SNAPSHOT_RATES})
WINDOW w AS (PARTITION BY series_id, date) QUALIFY snapshot_tag = max(snapshot_tag) OVER w"""

VERSION_HISTORY = f"""
WITH tags AS (
    SELECT *, row_number() OVER w AS place, lag(rate) OVER w AS earlier,
           count(*) OVER (PARTITION BY series_id, date) AS total
    FROM ({_SNAPSHOT_RATES}) WINDOW w AS (PARTITION BY series_id, date ORDER BY snapshot_tag))
SELECT series_id, date, (row_number() OVER w)::INT AS version, rate, snapshot_tag AS valid_from_tag,
       lead(snapshot_tag) OVER w AS valid_to_tag,
       coalesce(lead(place) OVER w, total + 1) - place AS snapshots,
       lead(place) OVER w IS NULL AS is_current
FROM tags WHERE place = 1 OR rate IS DISTINCT FROM earlier
WINDOW w AS (PARTITION BY series_id, date ORDER BY place)"""

CHANGE_EVENTS = f"""
SELECT *, new_rate - previous_rate AS delta_rate
FROM (SELECT 'policy_rate' AS dataset, series_id, date AS change_date,
             lag(rate) OVER (PARTITION BY series_id ORDER BY date) AS previous_rate, rate AS new_rate
      FROM ({CURRENT_RATES}))
WHERE new_rate <> previous_rate"""

QUARTERLY_LEVELS = f"""
SELECT series_id, {quarter_of("date")} AS quarter, avg(rate) AS policy_rate_avg,
       last(rate ORDER BY date) AS policy_rate_end, min(rate) AS policy_rate_min,
       max(rate) AS policy_rate_max, count(rate) AS policy_obs_count
FROM ({CURRENT_RATES}) GROUP BY ALL"""

QUARTERLY_SUMMARY = f"""
SELECT * FROM ({QUARTERLY_LEVELS}) LEFT JOIN (
    SELECT series_id, {quarter_of("change_date")} AS quarter,
           count(*)::DOUBLE AS policy_change_events, sum(delta_rate) AS policy_delta_sum,
           sum(abs(delta_rate)) AS policy_delta_abs_sum
    FROM ({CHANGE_EVENTS}) GROUP BY ALL) USING (series_id, quarter)"""

DOMINANT_SERIES = f"""
SELECT series_id, count(*) AS series_days FROM ({CURRENT_RATES})
GROUP BY series_id ORDER BY series_days DESC, series_id LIMIT 1"""

RATE_CONTEXT = f"""
SELECT quarter, series_id, series_days, COLUMNS('^policy_')
FROM ({QUARTERLY_SUMMARY}) JOIN ({DOMINANT_SERIES}) USING (series_id)"""

CYCLES = f"""
WITH turns AS (
    SELECT *, sign(delta_rate) IS DISTINCT FROM lag(sign(delta_rate)) OVER w AS turned
    FROM ({CHANGE_EVENTS}) WINDOW w AS (PARTITION BY series_id ORDER BY change_date)),
numbered AS (
    SELECT *, (sum(turned::INT) OVER (PARTITION BY series_id ORDER BY change_date))::INT AS cycle_no
    FROM turns)
SELECT series_id, cycle_no, if(min(delta_rate) > 0, 'tightening', 'easing') AS direction,
       min(change_date) AS start_date, max(change_date) AS end_date, count(*) AS moves,
       first(previous_rate ORDER BY change_date) AS start_rate,
       last(new_rate ORDER BY change_date) AS end_rate, sum(delta_rate) AS total_delta
FROM numbered GROUP BY series_id, cycle_no"""

SPREADS = f"""
WITH known AS (
    SELECT *, series_id = (SELECT series_id FROM ({DOMINANT_SERIES})) AS is_benchmark
    FROM ({CURRENT_RATES}) WHERE rate IS NOT NULL),
daily AS (
    SELECT a.series_id, a.date, a.rate - b.rate AS spread
    FROM (FROM known WHERE NOT is_benchmark) a
    ASOF JOIN (FROM known WHERE is_benchmark) b ON a.date >= b.date)
SELECT series_id, {quarter_of("date")} AS quarter, count(*) AS days, avg(spread) AS spread_avg,
       min(spread) AS spread_min, max(spread) AS spread_max, last(spread ORDER BY date) AS spread_end
FROM daily GROUP BY ALL"""
