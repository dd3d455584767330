"""Publish the referral, trial and web traffic reports together as dated runs."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recruitlens.operators import funnel as fn
from recruitlens.operators import trial as tl
from recruitlens.plans.funnel import FUNNEL_COLUMNS, FUNNEL_DIMS
from recruitlens.plans.traffic import traffic_extract_of
from recruitlens.session import checkpoint_root, sub_path
from recruitlens.sinks import publish_tables, published_runs, read_published
from recruitlens.sources.tables import Tables

DEFAULT_RUNS = (dt.datetime(2024, 10, 1), dt.datetime(2024, 11, 15), dt.datetime(2025, 1, 1))
DEFAULT_START = dt.date(2024, 9, 1)
# What the overview of a run adds up for each report.
TOTALS = {"referral_funnel": "referrals", "trial_outcomes": "referrals", "traffic_extract": "sessions"}


def reports_as_of(spark: SparkSession, root: str, run_ts: dt.datetime, start: dt.date) -> dict[str, DataFrame]:
    """The three reports from what had landed by ``run_ts``; traffic from ``start`` to the day before."""
    t = Tables(spark, root)
    now = F.lit(run_ts).cast("timestamp_ntz")
    enrolments = t.enrolments.where(F.col("loaded_at") <= now)
    rows = fn.referral_rows(enrolments, t.status_log, t.trial_records, t.sites, t.campaigns)
    events = t.web_events.where(F.col("received_at") <= now)
    outcomes = tl.trial_outcomes(fn.kept_referrals(enrolments, t.sites), t.trial_records, t.campaigns)
    return {"referral_funnel": fn.funnel_counts(rows, FUNNEL_DIMS).select(*FUNNEL_COLUMNS),
            "trial_outcomes": outcomes.select("protocol", "record_type", "referrals", *tl.OUTCOMES),
            "traffic_extract": traffic_extract_of(events, start, run_ts.date() - dt.timedelta(days=1))}


def run_overview(spark: SparkSession, target: str) -> DataFrame:
    """Rows and total of every report of each visible run, read from its files."""
    runs = published_runs(spark, target)
    latest = max((run_ts for run_ts, _ in runs), default=None)
    overview = None
    for run_ts, _ in runs:
        for name, total in TOTALS.items():
            report = read_published(spark, target, run_ts, name)
            row = report.agg(F.count(F.lit(1)).alias("row_count"), F.coalesce(F.sum(total), F.lit(0)).alias("total")).select(
                F.lit(run_ts).cast("timestamp_ntz").alias("run_ts"), F.lit(name).alias("dataset"), "row_count", "total",
                F.lit(run_ts == latest).alias("latest"))
            overview = row if overview is None else overview.union(row)
    return overview


def publish_report_set(spark: SparkSession, root: str, runs: Sequence[dt.datetime] = DEFAULT_RUNS,
                       start: dt.date = DEFAULT_START, target: str | None = None) -> DataFrame:
    """Publish the three reports of each run as CSV, so that dashboards never mix reports of different runs.

    Returns the overview of all runs below ``target`` (a new folder of the session's state unless given).
    """
    target = target or sub_path(checkpoint_root(spark), "report_sets", uuid.uuid4().hex)
    for run_ts in runs:
        publish_tables(reports_as_of(spark, root, run_ts, start), target, run_ts)
    return run_overview(spark, target)
