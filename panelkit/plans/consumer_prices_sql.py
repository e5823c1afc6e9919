"""DuckDB SQL queries for the consumer price index (CPI) tables."""

from panelkit.functions.parsing_sql import growth, number

ANNUAL_FACTS = f"""
SELECT 'cpi' AS dataset, snapshot_tag, group_code, maaned_code, NULL::VARCHAR AS maaned_label,
       CASE WHEN regexp_full_match(maaned_code, ' *0*(9[0-9]|[1-9][0-9]{{2,}}) *')
            THEN 'annual_assumed_from_code' ELSE 'unknown' END AS period_kind,
       header[:-6] AS series, header[-4:]::BIGINT AS year, header[-4:] AS time_period,
       {number("cell")} AS value
FROM cpi_wide UNPIVOT INCLUDE NULLS (cell FOR header IN (COLUMNS('_[0-9]{{4}}$')))"""

_QUARTER_COLUMNS = (
    "year || 'Q' || q AS quarter, make_date(year, 3 * q - 2, 1) AS quarter_start"
)
_METHOD = "'annual_value_repeated_each_quarter'"

QUARTERLY_FACTS = f"""
SELECT dataset, snapshot_tag, group_code, maaned_code, maaned_label, series, year, {_QUARTER_COLUMNS},
       value, {_METHOD} AS method
FROM (SELECT *, unnest([1, 2, 3, 4]) AS q FROM ({ANNUAL_FACTS}))"""

CURRENT_PRICES = f"""
SELECT group_code, maaned_code, series, year, min(value) AS value
FROM (SELECT * FROM ({ANNUAL_FACTS})
      QUALIFY snapshot_tag = max(snapshot_tag) OVER (PARTITION BY group_code, maaned_code))
GROUP BY ALL"""


def build_deflator_sql(prices_sql: str) -> str:
    """Build the quarterly deflator query from a subquery of current prices."""
    return f"""
    SELECT {_QUARTER_COLUMNS}, cpi_index, {_METHOD} AS cpi_method, value_count
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS q
          FROM (SELECT year, avg(value) AS cpi_index, count(value) AS value_count
                FROM ({prices_sql}) GROUP BY year))"""


DEFLATOR = build_deflator_sql(CURRENT_PRICES)

MONTHS_TO_QUARTERS = f"""
WITH quarters AS (
    SELECT group_code, series, year, (TRY_CAST(maaned_code AS INT) + 2) // 3 AS q,
           count(*)::INT AS months, avg(value) AS cpi_index
    FROM ({CURRENT_PRICES})
    WHERE group_code IS NOT NULL AND regexp_full_match(maaned_code, '0[1-9]|1[0-2]')
      AND value IS NOT NULL
    GROUP BY ALL)
SELECT a.group_code, a.series, a.year || 'Q' || a.q AS quarter, a.months, a.cpi_index,
       {growth("a.cpi_index", "b.cpi_index")} AS cpi_yoy_pct
FROM quarters a LEFT JOIN quarters b
  ON a.group_code = b.group_code AND a.series = b.series AND a.q = b.q AND a.year = b.year + 1"""
