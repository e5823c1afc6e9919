"""DuckDB SQL queries for the audit log reports."""

from panelkit.functions.parsing_sql import growth


def _json_integer_sql(path: str) -> str:
    return f"""CASE WHEN json_type(figures, '{path}') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(figures ->> '{path}' AS BIGINT) END"""


ENTRIES = f"""
SELECT *, {_json_integer_sql("$.profile.shape.rows")} AS row_count,
       {_json_integer_sql("$.profile.duplicate_key_rows")} AS duplicate_key_rows,
       coalesce(list_bool_or([name LIKE '%.parquet' FOR name IN output_files]), false)
           AS parquet_written,
       coalesce(len(warnings), 0)::INT AS warning_count
FROM (SELECT DISTINCT *, CASE WHEN json_valid(validation) THEN validation END AS figures FROM run_log)"""

CURRENT_STATE = f"""
SELECT workspace_id, table_name, entry_id, run_id, logged_at, snapshot_tag, row_count,
       duplicate_key_rows, parquet_written, warning_count, count(*) OVER w AS entries
FROM ({ENTRIES}) WINDOW w AS (PARTITION BY workspace_id, table_name)
QUALIFY row_number() OVER (w ORDER BY logged_at DESC, entry_id DESC) = 1"""

ROW_COUNT_DRIFT = f"""
SELECT *, {growth("row_count", "previous_row_count")} AS change_pct
FROM (SELECT entry_id, workspace_id, table_name, logged_at, row_count,
             lag(entry_id) OVER w AS previous_entry_id, lag(row_count) OVER w AS previous_row_count
      FROM ({ENTRIES}) WHERE row_count IS NOT NULL
      WINDOW w AS (PARTITION BY workspace_id, table_name ORDER BY logged_at, entry_id))
WHERE 10 * abs(row_count::HUGEINT - previous_row_count) > previous_row_count"""


def _last_tag_sql(table_name: str) -> str:
    return f"last_value(if(table_name = '{table_name}', snapshot_tag, NULL) IGNORE NULLS) OVER w"


MIXED_SNAPSHOTS = f"""
SELECT *, CASE WHEN hpi_tag IS NULL OR cpi_tag IS NULL THEN 'missing_input'
               WHEN list_unique([snapshot_tag, hpi_tag, cpi_tag, rate_tag, changes_tag]) > 1
               THEN 'mixed' ELSE 'consistent' END AS status
FROM (SELECT entry_id, workspace_id, snapshot_tag, {_last_tag_sql("fact_hpi_long")} AS hpi_tag,
             {_last_tag_sql("fact_cpi_quarterly")} AS cpi_tag, {_last_tag_sql("fact_policy_rate")} AS rate_tag,
             {_last_tag_sql("fact_policy_rate_changes")} AS changes_tag
      FROM ({ENTRIES}) WINDOW w AS (PARTITION BY workspace_id ORDER BY logged_at, entry_id)
      QUALIFY table_name = 'analysis_ready_quarterly')"""
