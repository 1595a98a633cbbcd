"""How busy each station is through the hours that its cars stay plugged in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilowatt.config import DEFAULTS, Settings
from kilowatt.functions.exprs import epoch_micros, gmt_timestamp

HOUR, DAY = 3600, 86_400


def _seconds(ts: str) -> Column:
    return F.floor(epoch_micros(ts) / 1_000_000).cast("long")


def hourly_events(clean: DataFrame) -> DataFrame:
    """(stationID, slot, second, cars, connected, charging, kwh): arrivals and departures of each session, hour by hour.

    A session arrives in every clock hour that it spans, with what it adds there, and
    leaves once. ``second`` counts from the hour's start; ``cars`` is 1 or -1.
    """
    start, done, end, slot = F.col("start"), F.col("done"), F.col("end"), F.col("slot")
    sessions = clean.where(F.col("stationID").isNotNull()).select(
        "stationID", "kWhDelivered", _seconds("connectionTime").alias("start"), _seconds("doneChargingTime").alias("done"), _seconds("disconnectTime").alias("end")
    )
    first_slot, opens = F.floor(start / HOUR), slot * HOUR
    arrives, leaves = F.greatest(start, opens), F.least(end, opens + HOUR)
    charging = F.greatest(F.least(done, opens + HOUR) - arrives, F.lit(0))
    kwh = F.when(done > start, F.col("kWhDelivered") * charging / (done - start)).when(slot == first_slot, F.col("kWhDelivered")).otherwise(0.0)
    nothing = F.lit(0).cast("long")

    def event(at: Column, cars: int, connected: Column, charged: Column, energy: Column) -> Column:
        return F.struct(
            (at - opens).alias("second"), F.lit(cars).alias("cars"), connected.alias("connected"), charged.alias("charging"), energy.alias("kwh")
        )

    # A car that stays until the slot closes can't lower the number before that.
    arrival, departure = event(arrives, 1, leaves - arrives, charging, kwh), event(end, -1, nothing, nothing, F.lit(0.0))
    return sessions.withColumn("slot", F.explode(F.sequence(first_slot, F.floor((end - 1) / HOUR)))).select(
        "stationID", "slot", F.explode(F.when(end < opens + HOUR, F.array(arrival, departure)).otherwise(F.array(arrival))).alias("e"),
    ).select("stationID", "slot", "e.*")


def load_curve(clean: DataFrame) -> DataFrame:
    """Connected and charging seconds, energy and the most cars at once, per station and clock hour.

    Takes cleaned sessions; those without a station are left out. A session is cut
    at the clock hours it spans (a day at most). Arrivals and departures are then
    summed per second, so that the running number of cars in a station's hour is
    taken over 3,600 rows at most, however many sessions the station has. Cars
    that leave in the second in which others arrive don't overlap them.
    """
    by_second = hourly_events(clean).groupBy("stationID", "slot", "second").agg(*[F.sum(c).alias(c) for c in ("cars", "connected", "charging", "kwh")])
    so_far = Window.partitionBy("stationID", "slot").orderBy("second").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_slot = by_second.withColumn("present", F.sum("cars").over(so_far)).groupBy("stationID", "slot").agg(
        F.sum("connected").alias("connected_seconds"), F.sum("charging").alias("charging_seconds"), F.sum("kwh").alias("kwh"), F.max("present").alias("peak_connected")
    )
    return per_slot.select(
        "stationID", (F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("slot").cast("int"))).alias("hour_slot"),
        "connected_seconds", "charging_seconds", "kwh", "peak_connected",
    )


def request_fulfilment(processed: DataFrame) -> DataFrame:
    """Per station, with and without congestion: whether drivers got the energy they asked for and left when they said.

    Counts processed sessions with a station and a requested energy; departures
    only where their text is a valid time.
    """
    asked = processed.where(F.col("stationID").isNotNull() & F.col("kWhRequested").isNotNull() & ~F.isnan("kWhRequested"))
    short, said, left = F.col("kWhRequested") - F.col("kWhDelivered"), F.col("said"), F.col("disconnectTime")
    return asked.withColumn("said", gmt_timestamp("requestedDeparture")).groupBy("stationID", "isCongested").agg(
        F.count("*").alias("sessions"), F.count_if(short <= 0).alias("fulfilled"), F.avg(F.greatest(short, F.lit(0.0))).alias("mean_shortfall_kwh"),
        F.count("said").alias("with_departure"), F.count_if(left < said).alias("left_early"), F.count_if(left > said).alias("overstayed"),
    )


def _peak_seconds(at: Column, peak: tuple[int, int]) -> Column:
    """Seconds within the peak hours from the epoch until ``at``."""
    opens, closes = (hour * HOUR for hour in peak)
    return F.floor(at / DAY) * (closes - opens) + F.greatest(F.least(F.pmod(at, F.lit(DAY)), F.lit(closes)) - opens, F.lit(0))


def off_peak_periods(clean: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """(sessionID, stationID, kWhDelivered, charging_seconds, is_peak, start, end): when each session should charge.

    A session needs as many seconds as it took in fact. It charges in the first
    seconds outside the peak hours while the car is plugged in, and only what
    these can't hold in the first peak seconds. A stretch's share follows from the
    seconds of its kind before it, so every session is planned in its own row.
    ``start`` and ``end`` count seconds from the epoch. A session that took no time
    has one empty period, at its start.
    """
    peak = (min(s.session_peak_hours), max(s.session_peak_hours) + 1)
    start, end, need, day, is_peak = (F.col(c) for c in ("start", "end", "charging_seconds", "day", "is_peak"))
    sessions = clean.where(F.col("stationID").isNotNull()).select(
        "sessionID", "stationID", "kWhDelivered", _seconds("connectionTime").alias("start"), _seconds("disconnectTime").alias("end"),
        (_seconds("doneChargingTime") - _seconds("connectionTime")).alias("charging_seconds"),
    )
    # Each day has a peak stretch, and before it one that began when the last day's peak ended.
    stretches = sessions.withColumn("day", F.explode(F.sequence(F.floor(start / DAY), F.floor(end / DAY) + 1))).withColumn("is_peak", F.explode(F.array(F.lit(False), F.lit(True))))
    opens = F.greatest(start, day * DAY + F.when(is_peak, peak[0] * HOUR).otherwise(peak[1] * HOUR - DAY))
    closes = F.least(end, day * DAY + F.when(is_peak, peak[1] * HOUR).otherwise(peak[0] * HOUR))
    peak_before = _peak_seconds(F.col("opens"), peak) - _peak_seconds(start, peak)
    off_peak = end - start - (_peak_seconds(end, peak) - _peak_seconds(start, peak))
    left = F.when(is_peak, need - off_peak - peak_before).otherwise(need - (F.col("opens") - start - peak_before))
    planned = stretches.withColumns({"opens": opens, "closes": closes}).where("opens < closes").withColumn("left", left)
    chosen = planned.where((F.col("left") > 0) | ((need == 0) & (F.col("opens") == start)))
    return chosen.select(
        "sessionID", "stationID", "kWhDelivered", "charging_seconds", "is_peak", F.col("opens").alias("start"), F.least("closes", F.col("opens") + F.greatest("left", F.lit(0))).alias("end")
    )


def planned_load(clean: DataFrame, periods: DataFrame) -> DataFrame:
    """Energy drawn per station and clock hour, in fact and in the periods of ``off_peak_periods``."""
    actual = clean.where(F.col("stationID").isNotNull()).select(
        "stationID", "kWhDelivered", (_seconds("doneChargingTime") - _seconds("connectionTime")).alias("charging_seconds"),
        _seconds("connectionTime").alias("start"), _seconds("doneChargingTime").alias("end"), F.lit(False).alias("planned"),
    )
    both = actual.unionByName(periods.select(*actual.columns[:-1], F.lit(True).alias("planned")))
    slot, start, end, need = F.col("slot"), F.col("start"), F.col("end"), F.col("charging_seconds")
    hours = both.withColumn("slot", F.explode(F.sequence(F.floor(start / HOUR), F.floor(F.greatest(start, end - 1) / HOUR))))
    inside = F.least(end, (slot + 1) * HOUR) - F.greatest(start, slot * HOUR)
    kwh = F.when(need > 0, F.col("kWhDelivered") * inside / need).otherwise(F.col("kWhDelivered"))
    drawn = hours.withColumn("kwh", kwh).groupBy("stationID", "slot").agg(
        F.sum(F.when(~F.col("planned"), F.col("kwh")).otherwise(0.0)).alias("actual_kwh"), F.sum(F.when(F.col("planned"), F.col("kwh")).otherwise(0.0)).alias("planned_kwh")
    )
    return drawn.select("stationID", (F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(hours=slot.cast("int"))).alias("hour_slot"), "actual_kwh", "planned_kwh")
