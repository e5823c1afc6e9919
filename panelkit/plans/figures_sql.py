"""DuckDB SQL query that derives the current figures from downloaded responses."""

from panelkit.functions.parsing_sql import number
from panelkit.plans.downloads_sql import (
    DOWNLOAD_CTES,
    MANIFEST,
    RATE_RECORDS,
    WIDE_CELLS,
    field_sql,
)

_LONG_CELLS = f"""
WITH {DOWNLOAD_CTES}
SELECT * EXCLUDE (cell), {number("cell")} AS value,
       make_date(TRY_CAST(time_period[:4] AS INT), 3 * coalesce(TRY_CAST(time_period[6] AS INT), 1) - 2, 1)
           AS period_start
FROM (SELECT download_id, dataset, {field_sql("Region")} AS region_code, {field_sql("Boligtype")} AS boligtype_code,
             {field_sql("Konsumgrp")} AS group_code, {field_sql("Maaned")} AS maaned_code,
             {field_sql("Tid")} AS time_period, unnest(names) AS series, unnest(fields) AS cell
      FROM (SELECT *, if(dataset = 'hpi', '[0-9]{{4}}K[1-4]', '[0-9]{{4}}') AS form FROM records)
      WHERE dataset IN ('hpi', 'cpi') AND regexp_full_match({field_sql("Tid")}, form)
        AND len(list_filter(names, lambda name: regexp_full_match(name, '.+ ' || form))) = 0)
WHERE series NOT IN ('', 'Region', 'Boligtype', 'Konsumgrp', 'Maaned', 'Tid')"""

CURRENT_FIGURES = f"""
WITH manifest AS ({MANIFEST}),
index_cells AS (
    FROM (({WIDE_CELLS}) UNION ALL BY NAME ({_LONG_CELLS})) JOIN manifest USING (download_id, dataset)),
cells AS (
    SELECT download_id, snapshot_tag, dataset, if('Region' IN column_names, region_code, '0') AS region_code,
           TRY_CAST(boligtype_code AS INT) AS boligtype_code, series, period_start, value
    FROM index_cells
    WHERE dataset = 'hpi' AND regexp_full_match(boligtype_code, '[0-9]{{1,9}}')
      AND (region_code IS NOT NULL OR 'Region' NOT IN column_names)
    UNION ALL BY NAME
    SELECT download_id, snapshot_tag, dataset, group_code, maaned_code, series, period_start, value
    FROM index_cells WHERE dataset = 'cpi'
    UNION ALL BY NAME
    SELECT download_id, snapshot_tag, dataset, series_id AS series, date AS period_start, rate AS value
    FROM ({RATE_RECORDS}) JOIN manifest USING (download_id) WHERE series_id IS NOT NULL AND date IS NOT NULL)
SELECT dataset, region_code, boligtype_code, group_code, maaned_code, series, period_start, value,
       snapshot_tag, download_id
FROM cells
QUALIFY 1 = row_number() OVER (
    PARTITION BY dataset, region_code, boligtype_code, group_code, maaned_code, series, period_start
    ORDER BY snapshot_tag DESC, value NULLS LAST, download_id)"""
