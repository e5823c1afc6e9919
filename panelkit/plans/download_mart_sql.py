"""DuckDB SQL query that builds the mart from downloaded responses."""

from panelkit.functions.parsing_sql import quarter_of
from panelkit.plans.consumer_prices_sql import build_deflator_sql
from panelkit.plans.downloads_sql import DOWNLOAD_CTES, field_sql
from panelkit.plans.figures_sql import CURRENT_FIGURES
from panelkit.plans.panel_sql import build_mart_sql, build_panel_sql
from panelkit.sources.extracts import RATE_HEADERS

_CURRENT_VALUE = "first(value ORDER BY snapshot_tag DESC, value NULLS LAST) AS value"

_LEVELS = f"""
SELECT region_code, boligtype_code, {quarter_of("period_start")} AS quarter,
       period_start AS quarter_start, min(value) FILTER (name = 'boligindeks') AS hpi_index,
       min(value) FILTER (name = 'sesjustboligindeks') AS hpi_sa_index
FROM (SELECT region_code, boligtype_code, lower(series) AS name, period_start, {_CURRENT_VALUE}
      FROM figures WHERE dataset = 'hpi' GROUP BY ALL)
GROUP BY ALL HAVING coalesce(hpi_index, hpi_sa_index) IS NOT NULL"""

_PRICES = f"""
SELECT group_code, maaned_code, lower(series) AS name, year(period_start) AS year, {_CURRENT_VALUE}
FROM figures WHERE dataset = 'cpi' GROUP BY ALL"""

_FEED_COLUMNS = ", ".join(
    f"{field_sql(*headers)} AS {name}" for name, headers in RATE_HEADERS.items()
)

DOWNLOADED_MART = f"""
WITH figures AS ({CURRENT_FIGURES}),
rate_feed AS (
    WITH {DOWNLOAD_CTES}
    SELECT {_FEED_COLUMNS}, snapshot_tag
    FROM records JOIN feed_downloads USING (download_id, dataset) WHERE good AND dataset = 'policy_rate')
{build_mart_sql(build_panel_sql(_LEVELS, build_deflator_sql(_PRICES)))}"""
