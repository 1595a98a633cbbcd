"""Cleaning session records as a stream.

Records arrive in file order, so late records and corrected versions come
after earlier ones. Cleaning rules are per record, so each record is measured
and judged as it arrives. A streaming aggregate keeps the chosen version of every
session in Spark's state store: latest modifiedAt, ties by greatest record_id.

A ``foreachBatch`` sink writes the chosen versions of the sessions that a
micro-batch touched to a folder named by batch id, replacing that folder, so a
batch replayed after a failure is written once. The current sessions and
station-hour counts are views over those folders. The query restarts from its
checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatt.config import DEFAULTS, Settings
from kilowatt.functions.exprs import gmt_timestamp
from kilowatt.operators import sessions as ops
from kilowatt.sources.schemas import CHARGE_SESSIONS


def chosen_versions(records: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Per session, the measured version that cleaning chooses and whether it is kept. Works on streams too."""
    order = F.struct(gmt_timestamp("modifiedAt").alias("modified"), F.col("record_id"))
    judged = ops.parse_and_measure(records).select("*", ops.first_failed_rule(s).isNull().alias("kept"))
    values = [c for c in ("kept", *ops.CLEAN_COLUMNS) if c != "sessionID"]
    return judged.groupBy("sessionID").agg(F.max_by(F.struct(*values), order).alias("v")).select("sessionID", "v.*")


def run_session_stream(
    spark: SparkSession, source_dir: str, root: str, files_per_batch: int | None = 1, s: Settings = DEFAULTS
) -> str:
    """Run the cleaning stream over the files in ``source_dir`` until all are read.

    State, checkpoint and outputs live under ``root``; running again resumes
    from the checkpoint and reads only new files. A batch takes ``files_per_batch``
    files, or with None all that have arrived.
    """
    limit = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    stream = spark.readStream.schema(CHARGE_SESSIONS).options(**limit).parquet(source_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(root, "changes", f"batch_id={batch_id}"))

    query = (
        chosen_versions(stream, s).writeStream.outputMode("update").foreachBatch(sink)
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return root


def current_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned sessions as of the last processed batch: each session's latest change, if kept."""
    changes = spark.read.parquet(os.path.join(root, "changes"))
    cols = list(ops.CLEAN_COLUMNS)
    latest = changes.groupBy("sessionID").agg(
        F.max_by(F.struct("kept", *[c for c in cols if c != "sessionID"]), "batch_id").alias("v")
    )
    return latest.where(F.col("v.kept")).select("sessionID", *[F.col(f"v.{c}").alias(c) for c in cols if c != "sessionID"])


def current_station_hours(spark: SparkSession, root: str) -> DataFrame:
    """Current sessions that start per (stationID, hour_slot), and the congestion flag."""
    placed = current_sessions(spark, root).where(F.col("stationID").isNotNull())
    counts = placed.groupBy("stationID", ops.hour_slot(F.col("connectionTime")).alias("hour_slot")).agg(F.count("*").alias("sessions"))
    return counts.withColumn("isCongested", (F.col("sessions") > 1).cast("int"))
