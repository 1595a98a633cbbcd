"""Explicit schemas of the input tables; nothing is inferred at read time."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _s(name):
    return StructField(name, StringType(), True)


def _d(name):
    return StructField(name, DoubleType(), True)


def _i(name):
    return StructField(name, IntegerType(), True)


def _l(name):
    return StructField(name, LongType(), True)


# Raw session export, one row per exported record.
CHARGE_SESSIONS = StructType(
    [
        _s("sessionID"),
        _s("record_id"),
        _s("clusterID"),
        _s("stationID"),
        _s("siteID"),
        _s("spaceID"),
        _s("connectionTime"),
        _s("disconnectTime"),
        _s("doneChargingTime"),
        _d("kWhDelivered"),
        _s("userID"),
        _d("WhPerMile"),
        _d("kWhRequested"),
        _d("milesRequested"),
        _d("minutesAvailable"),
        _s("requestedDeparture"),
        _s("timezone"),
        _s("paymentRequired"),
        _s("modifiedAt"),
        _s("userInputs"),
        _s("export_meta"),
        _s("range_end"),
        _s("range_start"),
        _s("min_kWh"),
        _s("site"),
        _s("export_items"),
        _s("userID_copy"),
    ]
)

# Delivery log of the session export, one row per delivered record line.
SESSION_DELIVERIES = StructType([_l("line_id"), _l("delivery_id"), _s("record_id")])

# District dimension.
GRID_INFO = StructType(
    [
        _l("num"),
        _l("grid"),
        _i("count"),
        _i("fast_count"),
        _i("slow_count"),
        _d("area"),
        _d("lon"),
        _d("la"),
        _i("CBD"),
        _i("dynamic_pricing"),
    ]
)

# One telemetry cell of a metric matrix: tick x district.
METRIC_CELLS = StructType([_i("tick"), _l("grid"), _d("value")])

# One row per 5-minute tick.
TICK_CALENDAR = StructType([_i("year"), _i("month"), _i("day"), _i("hour"), _i("minute"), _i("second")])

METRICS = ("occupancy", "price", "duration", "volume")

TABLE_SCHEMAS = {
    "charge_sessions": CHARGE_SESSIONS,
    "session_deliveries": SESSION_DELIVERIES,
    "grid_info": GRID_INFO,
    "grid_occupancy": METRIC_CELLS,
    "grid_price": METRIC_CELLS,
    "grid_duration": METRIC_CELLS,
    "grid_volume": METRIC_CELLS,
    "tick_calendar": TICK_CALENDAR,
}
