"""DuckDB SQL equivalents of the house price plans."""

from panelkit.functions.parsing_sql import growth, number

SEGMENT_KEY = "region_code, boligtype_code"
SEGMENT_WINDOW = f"(PARTITION BY {SEGMENT_KEY} ORDER BY quarter)"

INDEX_FACTS = f"""
SELECT 'hpi' AS dataset, snapshot_tag, {SEGMENT_KEY}, header[:-8] AS series,
       upper(header[-6:]) AS time_period, replace(header[-6:], 'k', 'Q') AS quarter,
       make_date(header[-6:-3]::INT, 3 * header[-1]::INT - 2, 1) AS quarter_start,
       {number("cell")} AS value
FROM hpi_wide UNPIVOT INCLUDE NULLS (cell FOR header IN (COLUMNS('_[0-9]{{4}}k[1-4]$')))"""

_SNAPSHOT_CELLS = f"""
SELECT region_code, TRY_CAST(boligtype_code AS INT) AS boligtype_code, series, quarter,
       quarter_start, snapshot_tag, min(value) AS value
FROM ({INDEX_FACTS})
WHERE region_code IS NOT NULL AND regexp_full_match(boligtype_code, '[0-9]{{1,9}}')
GROUP BY ALL"""

CURRENT_FIGURES = f"""
SELECT *, min(snapshot_tag) OVER (PARTITION BY {SEGMENT_KEY}) AS first_tag
FROM ({_SNAPSHOT_CELLS})
QUALIFY snapshot_tag = max(snapshot_tag) OVER (PARTITION BY {SEGMENT_KEY})"""

INDEX_LEVELS = f"""
SELECT {SEGMENT_KEY}, quarter, quarter_start,
       min(value) FILTER (series = 'boligindeks') AS hpi_index,
       min(value) FILTER (series = 'sesjustboligindeks') AS hpi_sa_index
FROM ({CURRENT_FIGURES})
GROUP BY ALL HAVING coalesce(hpi_index, hpi_sa_index) IS NOT NULL"""

GROWTH_COLUMNS = f"""
    {growth("hpi_index", "lag(hpi_index) OVER w")} AS hpi_qoq_pct,
    {growth("hpi_index", "lag(hpi_index, 4) OVER w")} AS hpi_yoy_pct,
    {growth("hpi_sa_index", "lag(hpi_sa_index) OVER w")} AS hpi_sa_qoq_pct,
    {growth("hpi_sa_index", "lag(hpi_sa_index, 4) OVER w")} AS hpi_sa_yoy_pct"""

INDEX_GROWTH = (
    f"SELECT *, {GROWTH_COLUMNS} FROM ({INDEX_LEVELS}) WINDOW w AS {SEGMENT_WINDOW}"
)

INDEX_REVISIONS = f"""
SELECT *, new_value - old_value AS revision,
       CASE WHEN old_value IS NULL THEN 'published' WHEN new_value IS NULL THEN 'withdrawn'
            ELSE 'revised' END AS kind
FROM (SELECT {SEGMENT_KEY}, series, quarter, snapshot_tag, lag(snapshot_tag) OVER w AS previous_tag,
             lag(value) OVER w AS old_value, value AS new_value
      FROM ({_SNAPSHOT_CELLS})
      WINDOW w AS (PARTITION BY {SEGMENT_KEY}, series, quarter ORDER BY snapshot_tag))
WHERE previous_tag IS NOT NULL AND old_value IS DISTINCT FROM new_value"""

REVISIONS_BY_AGE = f"""
SELECT series,
       date_diff('quarter', make_date(quarter[:4]::INT, 3 * quarter[6]::INT, 1),
                 try_strptime(snapshot_tag[:8], '%Y%m%d'))::INT AS age_quarters,
       count(*) AS revisions, count(*) FILTER (new_value > old_value) AS upward,
       avg({growth("new_value", "old_value")}) AS mean_revision_pct,
       avg(abs({growth("new_value", "old_value")})) AS mean_abs_revision_pct
FROM ({INDEX_REVISIONS}) WHERE old_value <> new_value GROUP BY ALL"""
