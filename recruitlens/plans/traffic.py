"""Traffic jobs: extracts, trailing reports, snapshots, sessions, estimates and conversion to referrals."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recruitlens.functions.columns import safe_div
from recruitlens.operators import traffic as tr
from recruitlens.operators.dedupe import current_enrolments
from recruitlens.session import checkpoint_root, sub_path
from recruitlens.sinks import publish_snapshot, read_snapshot_runs
from recruitlens.sources.payloads import flatten_web_report
from recruitlens.sources.tables import Tables

# The whole span of the event tables.
DEFAULT_START = dt.date(2023, 1, 1)
DEFAULT_END = dt.date(2024, 12, 31)
DEFAULT_AS_OF = dt.date(2025, 1, 1)
# Default publication schedule: (run time, last date included).
DEFAULT_RUNS = (
    (dt.datetime(2024, 7, 1, 6, 0), dt.date(2024, 6, 30)),
    (dt.datetime(2024, 10, 1, 6, 0), dt.date(2024, 9, 30)),
    (dt.datetime(2025, 1, 1, 6, 0), dt.date(2024, 12, 31)),
)


def traffic_extract_of(events: DataFrame, start, end) -> DataFrame:
    """Daily traffic with normalised source and medium for dates in [start, end]."""
    rows = tr.in_dates(tr.with_event_date(events), start, end)
    rows = tr.rewrite_source_medium(rows)
    return tr.traffic_counts(rows)


def traffic_extract(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Daily web traffic by property, place, source and medium, sources normalised."""
    return traffic_extract_of(Tables(spark, root).web_events, start, end)


def traffic_report(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sessions, users and active users for the thirty days up to the day before ``as_of``."""
    as_of = F.lit(as_of).cast("date")
    events = tr.with_event_date(Tables(spark, root).web_events)
    rows = events.where(F.col("date").between(F.date_sub(as_of, 30), F.date_sub(as_of, 1)))
    return tr.traffic_counts(rows)


def publish_traffic_runs(spark: SparkSession, events: DataFrame, target: str,
                         runs: Sequence[tuple[dt.datetime, dt.date]], start) -> None:
    """Publish one traffic extract per run, counting only events received by the run time.

    Each run lands under its own run timestamp; earlier runs stay as they
    are and publishing a run again replaces only that run.
    """
    for run_ts, end in runs:
        seen = events.where(F.col("received_at") <= F.lit(run_ts).cast("timestamp_ntz"))
        publish_snapshot(traffic_extract_of(seen, start, end), target, run_ts)


def publish_traffic_snapshot(spark: SparkSession, root: str, runs=DEFAULT_RUNS,
                             start=DEFAULT_START, target: str | None = None) -> DataFrame:
    """Publish the scheduled traffic runs and return every published row with its run time."""
    if target is None:
        target = sub_path(checkpoint_root(spark), "traffic_snapshots", uuid.uuid4().hex)
    publish_traffic_runs(spark, Tables(spark, root).web_events, target, runs, start)
    return read_snapshot_runs(spark, target).select(
        "run_ts", "property_id", "date", "country", "city", "source", "medium", "sessions",
        "users", "active_users")


def land_web_report(pages: DataFrame, rows_path: str, quarantine_path: str) -> None:
    """Write the daily rows of landed report pages as a table and the corrupt pages, with their keys, to quarantine."""
    keys = tuple(c for c in pages.columns if c != "payload")
    rows, bad = flatten_web_report(pages, keep=keys)
    rows.write.mode("overwrite").parquet(rows_path)
    bad.write.mode("overwrite").parquet(quarantine_path)


def web_sessionization(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Visitor sessions per user and property, split by an inactivity gap."""
    sessions = tr.sessionize(Tables(spark, root).web_events, gap_minutes * 60)
    return sessions.select("user_id", "property_id", "session_start", "session_end", "events",
                           "engaged", "source", "medium")


def approx_daily_users(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users and sessions and exact events per property and day."""
    return tr.daily_users_estimate(Tables(spark, root).web_events).select(
        "property_id", "date", "users", "sessions", "events")


def approx_top_sources(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The most frequent normalised traffic sources per property."""
    return tr.top_sources(Tables(spark, root).web_events, k)


def traffic_to_referral_rate(spark: SparkSession, root: str) -> DataFrame:
    """Daily sessions against referrals per normalised source."""
    t = Tables(spark, root)
    sessions = (t.web_events.select(F.to_date("ts").alias("date"),
                                    tr.normalized_source("source").alias("source"), "session_id")
                .where(F.col("session_id").isNotNull())
                .groupBy("date", "source", "session_id").agg(F.lit(1).alias("_one"))
                .groupBy("date", "source").agg(F.count(F.lit(1)).alias("sessions")))
    refs = (current_enrolments(t.enrolments)
            .select(F.to_date("ref_ts").alias("date"), tr.normalized_source("utm_source").alias("source"),
                    "participant_id")
            .where(F.col("participant_id").isNotNull())
            .groupBy("date", "source", "participant_id").agg(F.lit(1).alias("_one"))
            .groupBy("date", "source").agg(F.count(F.lit(1)).alias("referrals")))
    cond = sessions["date"].eqNullSafe(refs["date"]) & sessions["source"].eqNullSafe(refs["source"])
    both = sessions.join(refs, cond, "full").select(
        F.coalesce(sessions["date"], refs["date"]).alias("date"),
        F.coalesce(sessions["source"], refs["source"]).alias("source"),
        F.coalesce(sessions["sessions"], F.lit(0)).cast("long").alias("sessions"),
        F.coalesce(refs["referrals"], F.lit(0)).cast("long").alias("referrals"))
    return both.withColumn("rate", safe_div("referrals", "sessions"))
