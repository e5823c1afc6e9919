"""DuckDB SQL equivalents of the panel and the mart."""

from panelkit.functions.parsing_sql import growth
from panelkit.plans.consumer_prices_sql import DEFLATOR
from panelkit.plans.house_prices_sql import (
    SEGMENT_WINDOW,
    GROWTH_COLUMNS,
    INDEX_LEVELS,
    SEGMENT_KEY,
)
from panelkit.plans.rates_sql import RATE_CONTEXT


def build_panel_sql(levels_sql: str, deflator_sql: str) -> str:
    """Build the panel query from the index level and deflator queries, using rates from ``rate_feed``."""
    return f"""
    WITH filled AS (
        SELECT levels.*, cpi_index, cpi_method, COLUMNS('^policy_'),
               last_value(hpi_index IGNORE NULLS) OVER w AS plain,
               last_value(hpi_sa_index IGNORE NULLS) OVER w AS adjusted,
               last_value(cpi_index IGNORE NULLS) OVER w AS prices
        FROM ({levels_sql}) levels
        LEFT JOIN ({deflator_sql}) USING (quarter) LEFT JOIN ({RATE_CONTEXT}) USING (quarter)
        WINDOW w AS {SEGMENT_WINDOW})
    SELECT {SEGMENT_KEY}, quarter, hpi_index, hpi_sa_index, quarter_start, cpi_index, cpi_method,
           COLUMNS('^policy_'),
           {growth("plain", "lag(plain) OVER w")} AS hpi_index_qoq_pct,
           {growth("plain", "lag(plain, 4) OVER w")} AS hpi_index_yoy_pct,
           {growth("adjusted", "lag(adjusted) OVER w")} AS hpi_sa_index_qoq_pct,
           {growth("adjusted", "lag(adjusted, 4) OVER w")} AS hpi_sa_index_yoy_pct,
           {growth("prices", "lag(prices, 4) OVER w")} AS cpi_yoy_pct,
           hpi_index / nullif(cpi_index, 0) AS real_hpi_proxy,
           hpi_sa_index / nullif(cpi_index, 0) AS real_hpi_sa_proxy
    FROM filled WINDOW w AS {SEGMENT_WINDOW}"""


def build_mart_sql(panel_sql: str) -> str:
    """Build the mart query from a panel query."""
    return rf"""
    SELECT {SEGMENT_KEY}, quarter, quarter_start, hpi_index, hpi_sa_index, cpi_index, cpi_method,
           COLUMNS('^policy_'), COLUMNS('^(.*_pct|.*_proxy)$') AS '\1_part2', {GROWTH_COLUMNS},
           real_hpi_proxy, real_hpi_sa_proxy,
           {growth("real_hpi_proxy", "lag(real_hpi_proxy, 4) OVER w")} AS real_hpi_proxy_yoy_pct
    FROM ({panel_sql}) WINDOW w AS {SEGMENT_WINDOW}"""


PANEL = build_panel_sql(INDEX_LEVELS, DEFLATOR)
MART = build_mart_sql(PANEL)


def build_filtered_mart_sql(condition: str) -> str:
    """Build the mart query with each raw table filtered by ``condition``."""
    ctes = ", ".join(
        f"{name} AS (FROM main.{name} WHERE {condition})"
        for name in ("hpi_wide", "cpi_wide", "rate_feed")
    )
    return f"WITH {ctes} FROM ({MART})"
