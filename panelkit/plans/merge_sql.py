"""DuckDB SQL equivalents of the merged tables, computed from all snapshots at once."""

from panelkit.plans.house_prices_sql import CURRENT_FIGURES, SEGMENT_KEY
from panelkit.plans.rates_sql import CURRENT_RATES

MERGED_FIGURES = f"""
SELECT {SEGMENT_KEY}, series, quarter, value, snapshot_tag, first_tag FROM ({CURRENT_FIGURES})"""

MERGED_RATES = (
    f"SELECT series_id, date, rate, snapshot_tag, first_tag FROM ({CURRENT_RATES})"
)
