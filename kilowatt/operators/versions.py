"""What each delivery of session records changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilowatt.config import DEFAULTS, Settings
from kilowatt.functions.exprs import gmt_timestamp
from kilowatt.operators.sessions import VERSION_INPUT, first_failed_rule, parse_and_measure


def judged_records(raw: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """(record_id, sessionID, version): each record once, with what decides between versions and whether cleaning keeps it.

    Of two versions of a session, cleaning chooses the greater ``version``.
    """
    measured = parse_and_measure(raw.select(*VERSION_INPUT))
    version = F.struct(gmt_timestamp("modifiedAt").alias("modified"), "record_id", first_failed_rule(s).isNull().alias("kept"))
    return measured.select("record_id", "sessionID", version.alias("version")).dropDuplicates(["record_id"])


def delivery_report(deliveries: DataFrame, raw: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Per delivery: lines, unknown records, repeats, superseded versions, and corrections that changed a verdict.

    ``deliveries`` has a row for each delivered line (delivery_id, record_id).
    Deliveries count in the order of their ids. A session's history is one row for
    each delivery that brought versions of it, and its chosen version so far is a
    running maximum over these. Repeated lines and records are summed or dropped
    before any row is compared with others of its session.
    """
    lines = deliveries.groupBy("record_id", "delivery_id").agg(F.count("*").alias("lines"))
    known = lines.join(judged_records(raw, s), "record_id", "left").withColumn(
        "is_first", F.col("version").isNotNull() & (F.col("delivery_id") == F.min("delivery_id").over(Window.partitionBy("record_id")))
    )
    nothing = F.lit(0).cast("long")
    from_lines = known.select(
        "delivery_id", "lines",
        F.when(F.col("version").isNull(), F.col("lines")).otherwise(0).alias("unknown_records"),
        F.when(F.col("version").isNotNull(), F.col("lines") - F.col("is_first").cast("long")).otherwise(0).alias("repeats"),
        *[nothing.alias(c) for c in ("superseded", "corrections", "newly_kept", "newly_dropped")],
    )
    brought = known.where("is_first").groupBy("sessionID", "delivery_id").agg(F.max("version").alias("best"), F.count("*").alias("versions"))
    history = Window.partitionBy("sessionID")
    earlier = history.orderBy("delivery_id").rowsBetween(Window.unboundedPreceding, -1)
    seen = brought.withColumn("before", F.max("best").over(earlier)).withColumn("last", F.max("best").over(history))
    corrected = F.coalesce(F.col("best") > F.col("before"), F.lit(False))
    from_sessions = seen.select(
        "delivery_id", *[nothing.alias(c) for c in ("lines", "unknown_records", "repeats")],
        (F.col("versions") - (F.col("best") == F.col("last")).cast("long")).alias("superseded"),
        corrected.cast("long").alias("corrections"),
        (corrected & F.col("best.kept") & ~F.col("before.kept")).cast("long").alias("newly_kept"),
        (corrected & ~F.col("best.kept") & F.col("before.kept")).cast("long").alias("newly_dropped"),
    )
    both = from_lines.unionByName(from_sessions)
    return both.groupBy("delivery_id").agg(*[F.sum(F.coalesce(c, nothing)).alias(c) for c in both.columns[1:]])


def revenue_restatements(deliveries: DataFrame, raw: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Per delivery and month: sessions added, removed and revised, and the month's revenue as then known.

    A session is reported in the month in which it connected, while its latest
    version so far passes cleaning. Only a record's first delivery counts. Changes
    are summed per delivery and month first, so the running revenue of a month has
    one row for each delivery at most.
    """
    measured = parse_and_measure(raw.select(*VERSION_INPUT))
    reported = F.when(
        first_failed_rule(s).isNull(),
        F.struct(F.trunc("connectionTime", "month").alias("month"), (s.base_tariff * F.col("kWhDelivered")).alias("revenue")),
    )
    version = F.struct(gmt_timestamp("modifiedAt").alias("modified"), "record_id", reported.alias("reported"))
    records = measured.select("record_id", "sessionID", version.alias("version")).dropDuplicates(["record_id"])
    first = deliveries.groupBy("record_id").agg(F.min("delivery_id").alias("delivery_id"))
    brought = first.join(records, "record_id").groupBy("sessionID", "delivery_id").agg(F.max("version").alias("best"))
    earlier = Window.partitionBy("sessionID").orderBy("delivery_id").rowsBetween(Window.unboundedPreceding, -1)
    steps = brought.withColumn("last", F.max("best").over(earlier)).where(F.col("last").isNull() | (F.col("best") > F.col("last")))
    old, new = F.col("last.reported"), F.col("best.reported")
    stays = F.coalesce(old.month == new.month, F.lit(False))

    def change(month: Column, added: Column | int, removed: Column | int, revised: Column | int, gained: Column, lost: Column) -> Column:
        counts = [F.lit(n).cast("long").alias(name) for n, name in ((added, "added"), (removed, "removed"), (revised, "revised"))]
        return F.struct(month.alias("month"), *counts, gained.alias("gained"), lost.alias("lost"))

    nothing = F.lit(0.0)
    changes = F.when(stays, F.array(change(new.month, 0, 0, 1, new.revenue, old.revenue))).otherwise(
        F.array(change(new.month, 1, 0, 0, new.revenue, nothing), change(old.month, 0, 1, 0, nothing, old.revenue))
    )
    real = steps.where(~stays | (old.revenue != new.revenue)).select("delivery_id", F.explode(changes).alias("c")).select("delivery_id", "c.*").where("month is not null")
    monthly = real.groupBy("delivery_id", "month").agg(
        *[F.sum(c).alias(c) for c in ("added", "removed", "revised")],
        F.sum(F.when(F.col("added") > 0, F.col("gained")).otherwise(0.0)).alias("added_revenue"),
        F.sum(F.col("gained") - F.col("lost")).alias("net"),
    )
    so_far = Window.partitionBy("month").orderBy("delivery_id")
    sessions = F.sum(F.col("added") - F.col("removed")).over(so_far)
    return monthly.select(
        "delivery_id", "month", "added", "removed", "revised", "added_revenue", F.when(sessions > 0, F.sum("net").over(so_far)).otherwise(0.0).alias("reported_revenue")
    )
