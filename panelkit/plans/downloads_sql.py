"""DuckDB SQL queries for parsing downloaded responses."""

from panelkit.functions.parsing_sql import day, number

# One row per line. The header has line_no 0, and fields is null if the line has an unclosed quote.
_LINES = r"""
WITH texts AS (
    SELECT download_id, dataset,
           list_filter(regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n'),
                       lambda line: line <> '') AS lines
    FROM feed_downloads WHERE http_status = 200),
numbered AS (
    SELECT download_id, dataset, unnest(lines) AS line, unnest(range(len(lines)))::INT AS line_no,
           if(dataset <> 'policy_rate' OR len(split(lines[1], ';')) > len(split(lines[1], ',')),
              ';', ',') AS separator
    FROM texts),
patterned AS (
    SELECT *, replace('("(?:[^"]|"")*"(?:[^"#][^#]*)?|[^"#][^#]*|)#', '#', separator) AS field
    FROM numbered)
SELECT download_id, dataset, line_no, separator,
       CASE WHEN regexp_full_match(line || separator, '(?:' || field || ')*') THEN list_transform(
           regexp_extract_all(line || separator, field, 1),
           lambda raw: if(raw LIKE '"%',
                          replace(regexp_extract(raw, '^"((?:[^"]|"")*)"', 1), '""', '"')
                              || regexp_replace(raw, '^"(?:[^"]|"")*"', ''),
                          raw)) END AS fields
FROM patterned"""

DOWNLOAD_CTES = f"""
lines AS ({_LINES}),
headers AS (
    SELECT download_id, dataset, separator, fields AS names FROM lines
    WHERE line_no = 0 AND fields IS NOT NULL),
records AS (
    SELECT headers.*, line_no, fields, coalesce(len(fields) = len(names), false) AS good
    FROM headers JOIN lines USING (download_id) WHERE line_no > 0)"""


def _header_position_sql(*headers: str) -> str:
    return (
        "coalesce("
        + ", ".join(f"list_position(names, '{header}')" for header in headers)
        + ")"
    )


def field_sql(*headers: str) -> str:
    return f"nullif(fields[{_header_position_sql(*headers)}], '')"


MANIFEST = f"""
WITH {DOWNLOAD_CTES}
SELECT download_id, d.dataset, snapshot_tag,
       CASE WHEN names IS NOT NULL THEN 'landed'
            WHEN http_status = 200 AND body IS NOT NULL THEN 'empty' ELSE 'failed' END AS status,
       separator, if(names IS NULL, NULL, coalesce(good_lines, 0)) AS row_count,
       if(names IS NULL, NULL, coalesce(other_lines, 0)) AS bad_lines,
       len(names)::INT AS column_count, names AS column_names
FROM feed_downloads d LEFT JOIN headers USING (download_id) LEFT JOIN (
    SELECT download_id, count(*) FILTER (good) AS good_lines, count(*) FILTER (NOT good) AS other_lines
    FROM records GROUP BY download_id) USING (download_id)"""

WIDE_CELLS = f"""
WITH {DOWNLOAD_CTES}
SELECT download_id, line_no, column_no, dataset, region_code, boligtype_code, group_code, maaned_code,
       regexp_replace(header, ' [^ ]*$', '') AS series, split(header, ' ')[-1] AS time_period,
       make_date(time_period[:4]::INT, 3 * coalesce(TRY_CAST(time_period[6] AS INT), 1) - 2, 1)
           AS period_start,
       {number("cell")} AS value
FROM (SELECT download_id, line_no, dataset, {field_sql("Region")} AS region_code,
             {field_sql("Boligtype")} AS boligtype_code, {field_sql("Konsumgrp")} AS group_code,
             {field_sql("Maaned")} AS maaned_code, unnest(names) AS header, unnest(fields) AS cell,
             unnest(generate_series(1, len(names)))::INT AS column_no
      FROM records WHERE good)
WHERE dataset = 'hpi' AND regexp_full_match(header, '.+ [0-9]{{4}}K[1-4]')
   OR dataset = 'cpi' AND regexp_full_match(header, '.+ [0-9]{{4}}')"""

RATE_RECORDS = f"""
WITH {DOWNLOAD_CTES}
SELECT download_id, line_no,
       {field_sql("INSTRUMENT_TYPE")} || '.' || {field_sql("TENOR")} || '.' || {field_sql("UNIT_MEASURE")}
           || '.' || {field_sql("COLLECTION")} AS series_id,
       {field_sql("Instrument Type")} AS instrument_type_label, {field_sql("TENOR")} AS tenor_code,
       {field_sql("Tenor")} AS tenor_label, {field_sql("Unit of Measure")} AS unit_label,
       {field_sql("Collection Indicator")} AS collection_label,
       {day(field_sql("TIME_PERIOD", "Date", "date"))} AS date, {number(field_sql("OBS_VALUE"))} AS rate
FROM records WHERE good AND dataset = 'policy_rate'"""

_TIME_HEADERS = "Tid", "TIME_PERIOD", "Date", "date"

PROFILES = f"""
WITH {DOWNLOAD_CTES},
timed AS (
    SELECT download_id, line_no, names[{_header_position_sql(*_TIME_HEADERS)}] AS time_column,
           {field_sql(*_TIME_HEADERS)} AS code, {field_sql("Region")} AS region,
           list_contains(names, 'Region') AS has_regions,
           dataset = 'policy_rate' AND time_column IS NOT NULL AS daily,
           if(daily, {day("code")}, NULL) AS date
    FROM headers LEFT JOIN (SELECT download_id, line_no, fields FROM records WHERE good)
    USING (download_id))
SELECT download_id, count(line_no) AS row_count, time_column, min(code) AS time_min_code,
       max(code) AS time_max_code, if(has_regions, count(DISTINCT region), NULL) AS distinct_regions,
       if(daily, count(date) / nullif(count(line_no), 0), NULL) AS date_parse_rate,
       min(date) AS date_min, max(date) AS date_max
FROM timed GROUP BY download_id, time_column, has_regions, daily"""
