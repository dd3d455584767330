"""Structured Streaming jobs over landed files: current-version upserts, daily referrals, hourly traffic.

Each job reads a landing folder as a file stream, keeps its progress in a
checkpoint folder and writes its result below a state folder, so a stopped
job resumes where it left off without counting anything twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recruitlens.functions.columns import norm_channel, strip_ws
from recruitlens.operators.dedupe import current_version_order, keep_first
from recruitlens.session import sub_path

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_MINUTE = 60_000_000


def _run(query_builder, checkpoint: str, available_now: bool = True, timeout_s: int | None = None):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    q = writer.start()
    q.awaitTermination(timeout_s)
    return q


def landed_stream(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int | None = 1) -> DataFrame:
    """A file stream over parquet files landed below ``landing`` (one folder per delivery), oldest first.

    With ``files_per_batch`` None, all files that wait form one batch.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(sub_path(landing, "*"))


# --- current-version upsert ----------------------------------------------

COMPACT_EVERY = 8


def _delta(state: str, n: int) -> str:
    return sub_path(state, "delta", f"v={n}")


def _base(state: str, n: int) -> str:
    return sub_path(state, "base", f"v={n}")


def _versions(spark: SparkSession, root: str) -> list[int]:
    """The versions stored below ``root``, by the names of their folders; no rows are read."""
    try:
        files = spark.read.parquet(root).inputFiles()
        return sorted({int(file.split("/")[-2].removeprefix("v=")) for file in files})
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return []
        raise


def _current(spark: SparkSession, state: str, key: str, upto: int, bases: list[int]) -> DataFrame | None:
    """Newest row per key over the latest base at or before ``upto`` and the deltas after it."""
    base = max([b for b in bases if b <= upto], default=0)
    paths = ([_base(state, base)] if base else []) + [_delta(state, v) for v in range(base + 1, upto + 1)]
    if not paths:
        return None
    return keep_first(spark.read.parquet(*paths), [key], current_version_order())


def stream_upsert(spark: SparkSession, landing: str, schema: T.StructType, state: str, checkpoint: str,
                  key: str = "enrolment_id", files_per_batch: int | None = 1,
                  compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Merge each micro-batch into the current-version table, newest version winning.

    Micro-batch n writes its newest row per key as delta n + 1, so its cost
    follows the batch; every ``compact_every`` batches the latest base and
    the deltas after it are folded into a new base. A replayed batch
    rewrites the same files, so nothing is merged twice. Returns the
    current table.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        version = batch_id + 1
        keep_first(batch, [key], current_version_order()).write.mode("overwrite").parquet(_delta(state, version))
        if version % compact_every == 0:
            bases = _versions(session, sub_path(state, "base"))
            _current(session, state, key, version, [b for b in bases if b < version]).write.mode(
                "overwrite").parquet(_base(state, version))

    builder = landed_stream(spark, landing, schema, files_per_batch).writeStream.foreachBatch(merge)
    _run(builder, checkpoint)
    return read_latest_version(spark, state, key)


def read_latest_version(spark: SparkSession, state: str, key: str = "enrolment_id") -> DataFrame:
    """The current table: the latest base with the deltas written after it."""
    deltas = _versions(spark, sub_path(state, "delta"))
    bases = _versions(spark, sub_path(state, "base"))
    return _current(spark, state, key, max(deltas, default=0), bases)


# --- daily referrals -----------------------------------------------------

def stream_daily_referrals(spark: SparkSession, landing: str, schema: T.StructType, campaigns: DataFrame,
                           state: str, checkpoint: str, files_per_batch: int | None = 1) -> DataFrame:
    """Distinct participants per protocol, referral day and channel as records land; no lateness limit.

    The stream keeps one state entry per (protocol, day, channel,
    participant) and rewrites the complete count table after each batch.
    """
    camp = campaigns.select("attribution_id", norm_channel("channel").alias("channel"))
    rows = (landed_stream(spark, landing, schema, files_per_batch)
            .join(camp, "attribution_id", "left")
            .select(strip_ws("study_id").alias("protocol"), F.to_date("ref_ts").alias("ref_date"),
                    "channel", "participant_id")
            .where(F.col("participant_id").isNotNull())
            .dropDuplicates(["protocol", "ref_date", "channel", "participant_id"]))
    counts = rows.groupBy("protocol", "ref_date", "channel").agg(F.count(F.lit(1)).alias("referrals"))
    target = sub_path(state, "daily_referrals")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    builder = counts.writeStream.outputMode("complete").foreachBatch(write)
    _run(builder, checkpoint)
    return spark.read.parquet(target)


# --- hourly traffic ------------------------------------------------------

def prior_max(df: DataFrame, order_col: str, value_col: str, out: str) -> DataFrame:
    """Add ``out``: the greatest ``value_col`` among rows with a strictly smaller ``order_col``, in
    microseconds since the epoch (NULL for the earliest rows).

    Rows are bucketed by the hour and the minute of ``order_col``. Each minute
    computes its running maximum on its own; earlier minutes of the same hour
    come from a table of one row per minute, and earlier hours from a table of
    one row per hour. No step orders more than one minute of rows together,
    and the only unpartitioned window runs over the hour table.
    """
    order_us = F.unix_micros(F.col(order_col).cast("timestamp"))
    keyed = df.withColumns({"_o": order_us, "_b": F.floor(order_us / F.lit(MICROS_PER_HOUR)),
                            "_m": F.floor(order_us / F.lit(MICROS_PER_MINUTE)),
                            "_v": F.unix_micros(F.col(value_col).cast("timestamp"))})
    per_minute = keyed.groupBy("_b", "_m").agg(F.max("_v").alias("_mmax"))
    minutes_before = per_minute.select("_b", "_m", F.max("_mmax").over(
        Window.partitionBy("_b").orderBy("_m").rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier_m"))
    per_hour = per_minute.groupBy("_b").agg(F.max("_mmax").alias("_bmax"))
    hours_before = per_hour.select("_b", F.max("_bmax").over(
        Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier_b"))
    inside = F.max("_v").over(Window.partitionBy("_m").orderBy("_o").rangeBetween(Window.unboundedPreceding, -1))
    out_df = (keyed.withColumn("_inside", inside)
              .join(minutes_before, ["_b", "_m"], "left")
              .join(hours_before, "_b", "left"))
    return out_df.withColumn(out, F.greatest(F.col("_inside"), F.col("_earlier_m"), F.col("_earlier_b"))).drop(
        "_o", "_b", "_m", "_v", "_inside", "_earlier_m", "_earlier_b")


def stream_hourly_traffic(spark: SparkSession, landing: str, schema: T.StructType, state: str,
                          checkpoint: str, lateness_hours: int = 72, files_per_batch: int | None = 1) -> DataFrame:
    """Hourly events, sessions and users per property from web events as they land.

    An event is accepted when its ts is at most ``lateness_hours`` before the
    greatest ts delivered before it (earlier batches, and earlier receive
    times within its batch). Files of one delivery have no order among each
    other: where a delivery has several, run the job after each one with
    ``files_per_batch`` None. Accepted events are stored per batch (a replay
    overwrites its own batch) with the running maximum, and the hourly
    table counts each event id once.
    """
    lateness_us = lateness_hours * MICROS_PER_HOUR
    accepted_path = sub_path(state, "accepted")
    maxima_path = sub_path(state, "maxima")

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        carried = None
        if batch_id > 0:
            try:
                carried = (session.read.parquet(maxima_path).where(F.col("batch_id") < batch_id)
                           .agg(F.max("max_ts_us")).first()[0])
            except Exception as err:
                if "PATH_NOT_FOUND" not in str(err):
                    raise
        rows = prior_max(batch, "received_at", "ts", "_prior")
        seen = F.greatest(F.col("_prior"), F.lit(carried).cast("long")) if carried is not None else F.col("_prior")
        ts_us = F.unix_micros(F.col("ts").cast("timestamp"))
        keep = seen.isNull() | (ts_us >= seen - F.lit(lateness_us))
        acc = rows.where(keep).select("property_id", F.date_trunc("hour", F.col("ts")).cast("timestamp_ntz").alias("window_start"),
                                      "event_id", "session_id", "user_id")
        (acc.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(accepted_path))
        batch_max = batch.agg(F.max(F.unix_micros(F.col("ts").cast("timestamp"))).alias("max_ts_us"))
        (batch_max.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(maxima_path))

    builder = landed_stream(spark, landing, schema, files_per_batch).writeStream.foreachBatch(process)
    _run(builder, checkpoint)
    return hourly_from_accepted(spark.read.parquet(accepted_path))


def hourly_from_accepted(accepted: DataFrame) -> DataFrame:
    """events, sessions and users per property and hour, each event id once."""
    per_event = (accepted.groupBy("property_id", "window_start", "event_id")
                 .agg(F.first("session_id").alias("session_id"), F.first("user_id").alias("user_id")))
    sessions = (per_event.where(F.col("session_id").isNotNull())
                .groupBy("property_id", "window_start", "session_id").agg(F.lit(1).alias("_x"))
                .groupBy("property_id", "window_start").agg(F.count(F.lit(1)).alias("sessions")))
    users = (per_event.where(F.col("user_id").isNotNull())
             .groupBy("property_id", "window_start", "user_id").agg(F.lit(1).alias("_x"))
             .groupBy("property_id", "window_start").agg(F.count(F.lit(1)).alias("users")))
    events = per_event.groupBy("property_id", "window_start").agg(F.count(F.lit(1)).alias("events"))
    return (events.join(sessions, ["property_id", "window_start"], "left")
            .join(users, ["property_id", "window_start"], "left")
            .select("property_id", "window_start", "events",
                    F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
                    F.coalesce("users", F.lit(0)).cast("long").alias("users")))
