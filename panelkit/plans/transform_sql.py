"""DuckDB SQL for the validation records of the processed tables."""

from panelkit.plans.consumer_prices_sql import ANNUAL_FACTS, QUARTERLY_FACTS
from panelkit.plans.house_prices_sql import INDEX_FACTS, SEGMENT_KEY
from panelkit.plans.panel_sql import PANEL
from panelkit.plans.rates_sql import CHANGE_EVENTS, RATE_FACTS


def _validation_record_sql(
    table_name: str, query: str, column_count: int, key_cols: str, value_col: str
) -> str:
    period_col = key_cols.split(", ")[-1]
    has_null_key = " OR ".join(f"{key} IS NULL" for key in key_cols.split(", "))
    return f"""
    SELECT '{table_name}' AS table_name, count(*) AS row_count, {column_count} AS column_count,
           count(*) FILTER ({has_null_key}) AS null_key_rows,
           count(*) - count(DISTINCT row({key_cols})) AS duplicate_key_rows,
           count(*) - count({value_col}) AS missing_values,
           count(*) FILTER ({value_col} < 0) AS negative_values,
           min({period_col})::VARCHAR AS first_period, max({period_col})::VARCHAR AS last_period
    FROM ({query})"""


_ITEM_KEY = "snapshot_tag, group_code, maaned_code, series"

VALIDATION_RECORDS = " UNION ALL ".join(
    [
        _validation_record_sql(
            "fact_hpi_long",
            INDEX_FACTS,
            9,
            f"snapshot_tag, {SEGMENT_KEY}, series, quarter",
            "value",
        ),
        _validation_record_sql(
            "fact_cpi_long", ANNUAL_FACTS, 10, f"{_ITEM_KEY}, year", "value"
        ),
        _validation_record_sql(
            "fact_cpi_quarterly", QUARTERLY_FACTS, 11, f"{_ITEM_KEY}, quarter", "value"
        ),
        _validation_record_sql(
            "fact_policy_rate", RATE_FACTS, 16, "snapshot_tag, series_id, date", "rate"
        ),
        _validation_record_sql(
            "fact_policy_rate_changes",
            CHANGE_EVENTS,
            6,
            "series_id, change_date",
            "delta_rate",
        ),
        _validation_record_sql(
            "analysis_ready_quarterly",
            PANEL,
            23,
            f"{SEGMENT_KEY}, quarter",
            "hpi_index",
        ),
    ]
)
