"""DuckDB reference queries that compute the expected archive contents from the raw tables."""

from panelkit.functions.parsing_sql import number


def _raw_rows_sql(dataset: str, table: str, value_col_pattern: str) -> str:
    return f"""
    SELECT '{dataset}' AS dataset, snapshot_tag,
           list_transform(cells, lambda cell: {number("cell")}) AS numbers, length(text) AS length
    FROM (SELECT snapshot_tag, [*COLUMNS('{value_col_pattern}')] AS cells,
                 concat(*COLUMNS(* EXCLUDE (snapshot_tag))) AS text FROM {table})"""


_SNAPSHOT_STATS = f"""
SELECT dataset, snapshot_tag, count(*) AS row_count, sum(list_count(numbers))::BIGINT AS value_count,
       sum(list_sum(numbers)) AS value_sum, sum(length)::BIGINT AS text_length
FROM ({_raw_rows_sql("hpi", "hpi_wide", "_[0-9]{4}k[1-4]$")}
      UNION ALL {_raw_rows_sql("cpi", "cpi_wide", "_[0-9]{4}$")}
      UNION ALL {_raw_rows_sql("policy_rate", "rate_feed", "^obs_value$")})
GROUP BY ALL"""

INVENTORY = f"""
SELECT dataset, snapshot_tag, unnest(['csv', 'parquet']) AS file_format, row_count, value_count,
       text_length
FROM ({_SNAPSHOT_STATS})"""

LATEST_TOTALS = f"""
WITH snapshots AS ({_SNAPSHOT_STATS})
SELECT dataset, snapshot_tag,
       CASE WHEN row_count IS NULL THEN 'missing' WHEN dataset = 'hpi' THEN 'csv'
            ELSE 'parquet' END AS file_format,
       row_count, value_count, value_sum
FROM (SELECT unnest(['hpi', 'cpi', 'policy_rate']) AS dataset,
             (SELECT max(snapshot_tag) FROM snapshots) AS snapshot_tag)
LEFT JOIN snapshots USING (dataset, snapshot_tag)"""

RESOLVED_ASSETS = """
WITH wanted AS (
    SELECT workspace_id, unnest(['hpi', 'cpi', 'policy_rate']) AS dataset, snapshot_tag
    FROM (SELECT workspace_id,
                 max(nullif(regexp_extract(file_name, '_([0-9]{8}_[0-9]{4})[.](?i:csv|parquet)$', 1),
                            '')) AS snapshot_tag
          FROM raw_listing GROUP BY workspace_id))
SELECT w.*,
       CASE WHEN snapshot_tag IS NULL THEN 'no_snapshot' WHEN p.file_name IS NOT NULL THEN 'parquet'
            WHEN c.file_name IS NOT NULL THEN 'csv' ELSE 'missing' END AS status,
       coalesce(p.file_name, c.file_name) AS file_name,
       coalesce(p.size_bytes, c.size_bytes) AS size_bytes
FROM wanted w
LEFT JOIN raw_listing p
  ON p.workspace_id = w.workspace_id AND p.file_name = dataset || '_' || snapshot_tag || '.parquet'
LEFT JOIN raw_listing c
  ON c.workspace_id = w.workspace_id AND c.file_name = dataset || '_' || snapshot_tag || '.csv'"""
