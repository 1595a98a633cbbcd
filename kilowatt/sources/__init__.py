"""Reading input tables with explicit schemas, and writing results."""

from kilowatt.sources.schemas import (
    CHARGE_SESSIONS,
    GRID_INFO,
    METRIC_CELLS,
    TICK_CALENDAR,
)
from kilowatt.sources.tables import (
    read_charge_sessions,
    read_grid_info,
    read_metric,
    read_table,
    read_tick_calendar,
)
from kilowatt.sources.sinks import work_path, write_table

__all__ = [
    "CHARGE_SESSIONS",
    "GRID_INFO",
    "METRIC_CELLS",
    "TICK_CALENDAR",
    "read_charge_sessions",
    "read_grid_info",
    "read_metric",
    "read_table",
    "read_tick_calendar",
    "work_path",
    "write_table",
]
