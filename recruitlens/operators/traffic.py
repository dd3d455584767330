"""Web traffic: source and medium rules, distinct-user reports, sessions and approximate counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recruitlens.functions.columns import strip_ws

TRAFFIC_DIMS = ("property_id", "date", "country", "city", "source", "medium")


def normalized_source(source: str | Column) -> Column:
    """Traffic source after the source rules: lower-cased and trimmed, the Facebook
    family ('fb', 'instagram') as 'facebook', and no source or '(direct)' as 'direct'."""
    s = F.lower(strip_ws(source))
    s = F.when(s.isin("fb", "instagram"), F.lit("facebook")).otherwise(s)
    return F.when(s.isNull() | (s == F.lit("(direct)")), F.lit("direct")).otherwise(s)


def rewrite_source_medium(df: DataFrame, source: str = "source", medium: str = "medium") -> DataFrame:
    """Apply the ordered source and medium rules; each rule sees the results of the ones before.

    1. source lower-cased and trimmed;
    2. 'fb' or 'instagram' become 'facebook';
    3. a source containing 'google' keeps medium 'cpc', any other medium becomes 'organic';
    4. a NULL or '(direct)' source becomes 'direct' with medium 'none';
    5. medium lower-cased with spaces as '_'.
    """
    s = F.lower(strip_ws(source))
    m = F.col(medium)
    s = F.when(s.isin("fb", "instagram"), F.lit("facebook")).otherwise(s)
    google = F.coalesce(s.contains("google"), F.lit(False))
    m = F.when(google & ~F.coalesce(m == F.lit("cpc"), F.lit(False)), F.lit("organic")).otherwise(m)
    direct = s.isNull() | (s == F.lit("(direct)"))
    m = F.when(direct, F.lit("none")).otherwise(m)
    s = F.when(direct, F.lit("direct")).otherwise(s)
    m = F.replace(F.lower(m), F.lit(" "), F.lit("_"))
    return df.withColumns({source: s, medium: m})


def traffic_counts(events: DataFrame, dims: Sequence[str] = TRAFFIC_DIMS) -> DataFrame:
    """Sessions, users and active users (users with an engaged event) per group.

    Repeated deliveries of an event do not change distinct counts, so they
    need no separate pass. Events are first reduced to one row per group,
    user and session. Each such row then stands for its user and for its
    session, so one aggregate counts both and the events are read once.
    """
    per_session = (events.groupBy(*dims, "user_id", "session_id")
                   .agg(F.bool_or(F.coalesce(F.col("engaged"), F.lit(False))).alias("_engaged")))
    who = F.array(F.struct(F.lit(True).alias("user"), F.col("user_id").alias("id")),
                  F.struct(F.lit(False).alias("user"), F.col("session_id").alias("id")))
    return (per_session.select(*dims, "_engaged", F.inline(who).alias("_user", "_id"))
            .where(F.col("_id").isNotNull())
            .groupBy(*dims, "_user", "_id").agg(F.bool_or("_engaged").alias("_engaged"))
            .groupBy(*dims).agg(F.count_if(~F.col("_user")).alias("sessions"),
                                F.count_if(F.col("_user")).alias("users"),
                                F.count_if(F.col("_user") & F.col("_engaged")).alias("active_users")))


def with_event_date(events: DataFrame) -> DataFrame:
    return events.withColumn("date", F.to_date("ts"))


def in_dates(df: DataFrame, start, end, col: str = "date") -> DataFrame:
    """Rows whose ``col`` lies in [start, end]."""
    return df.where(F.col(col).between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def sessionize(events: DataFrame, gap_seconds: int = 1800,
               keys: Sequence[str] = ("user_id", "property_id"), chunk_seconds: int = 3600) -> DataFrame:
    """Rebuild sessions per user and property by an inactivity gap.

    Events are ordered by (ts, event_id); a new session starts when the
    next event comes more than ``gap_seconds`` after the previous one.
    Repeated deliveries of an event sit next to each other in that order
    and are counted once; a session's first event gives its source and
    medium. Events without a time or a key belong to no session.

    A very active user must not put all of their events into one task, so
    each user's events are cut into chunks of ``chunk_seconds`` that are
    sessionized independently. The pieces are then put in order per user,
    and a piece that begins within ``gap_seconds`` of the end of the one
    before continues its session. A chunk holds few pieces, so this order is
    bounded by time, not by event volume.
    """
    gap_us = gap_seconds * 1_000_000
    us = F.unix_micros(F.col("ts").cast("timestamp"))
    known = events.dropna(subset=["ts", *keys])
    chunked = known.withColumns({"_us": us, "_chunk": F.floor(us / F.lit(chunk_seconds * 1_000_000))})
    w = Window.partitionBy(*keys, "_chunk").orderBy("ts", "event_id")
    prev_us = F.lag("_us").over(w)
    flagged = chunked.withColumns({
        "_repeat": F.coalesce(F.lag("event_id").over(w) == F.col("event_id"), F.lit(False)),
        "_new": prev_us.isNull() | ((F.col("_us") - prev_us) > F.lit(gap_us)),
    })
    numbered = flagged.withColumn(
        "_local", F.sum(F.col("_new").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = numbered.groupBy(*keys, "_chunk", "_local").agg(
        F.min("_us").alias("_start_us"), F.max("_us").alias("_end_us"),
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
        F.count_if(~F.col("_repeat")).alias("events"),
        F.bool_or(F.coalesce(F.col("engaged"), F.lit(False))).alias("engaged"),
        F.min(F.struct("ts", "event_id", "source", "medium")).alias("_first"))

    by_user = Window.partitionBy(*keys).orderBy("_chunk", "_local")
    begins = F.coalesce(F.col("_start_us") - F.lag("_end_us").over(by_user) > F.lit(gap_us), F.lit(True))
    sessions = pieces.withColumn("_begins", begins.cast("int")).withColumn(
        "_session", F.sum("_begins").over(by_user.rowsBetween(Window.unboundedPreceding, 0)))
    merged = sessions.groupBy(*keys, "_session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"),
        F.bool_or("engaged").alias("engaged"),
        F.min("_first").alias("_first"))
    return merged.select(*keys, "session_start", "session_end", "events", "engaged",
                         F.col("_first.source").alias("source"), F.col("_first.medium").alias("medium"))


# Size of the distinct-count sketches: 2^14 slots. Up to about a thousand
# distinct ids a sketch keeps the hashed ids themselves, so small counts come
# out exact (the register form alone can merge two of a handful of ids and
# read 3 as 2); beyond that the relative standard error is about 0.8%.
SKETCH_LG_K = 14


def daily_users_estimate(events: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct users and sessions per property and day, and the exact event count.

    Events are first reduced to one row per event id within each property
    and day (repeated deliveries collapse, partially before the shuffle).
    Users and sessions are counted with mergeable HLL sketches: each task
    builds one bounded sketch per group and the sketches are merged after
    the shuffle, so a hot property-day costs no more memory than any other.
    Repeated ids never change a sketch.
    """
    keys = ["property_id", "date"]
    per_event = (events.withColumn("date", F.to_date("ts"))
                 .groupBy(*keys, "event_id")
                 .agg(F.first("user_id").alias("user_id"), F.first("session_id").alias("session_id")))
    return per_event.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("users"),
        F.hll_sketch_estimate(F.hll_sketch_agg("session_id", lg_k)).alias("sessions"),
        F.count(F.lit(1)).alias("events"))


def top_sources(events: DataFrame, k: int = 10) -> DataFrame:
    """The k sources with the most events per property (repeated event ids once).

    Counts are exact, which meets any over-count bound; the ranking window
    runs over one row per property and source.
    """
    per_event = (events.select("property_id", "event_id", normalized_source("source").alias("source"))
                 .groupBy("property_id", "source", "event_id").agg(F.lit(1).alias("_one")))
    counts = per_event.groupBy("property_id", "source").agg(F.count(F.lit(1)).alias("events"))
    w = Window.partitionBy("property_id").orderBy(F.col("events").desc(), F.col("source").asc_nulls_last())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("property_id", "rank", "source", "events"))
