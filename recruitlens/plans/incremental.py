"""Incremental jobs over landed batches: newest-wins upserts and month-by-month funnel refresh.

Landed referral records arrive in daily batches (one per date of
``loaded_at``). State lives in a folder the caller names, normally below
the cluster's shared checkpoint folder:

- ``delta/v=<n>``: the rows commit n merged, reduced to the newest per key;
- ``base/v=<n>``: a compacted current table, written every few commits;
- ``commits``: one JSON record per commit with the batches it covered and
  the base it builds on;
- ``funnel``: funnel counts partitioned by referral month (refresh only);
- ``moved/v=<n>``: referrals whose version in commit n has another referral
  month than a stored one, with that earlier month (refresh only).

A commit writes only its own batch, so its cost follows the batch, not the
table. The current table is the newest version per key over the latest
base and the deltas after it; compaction folds them into a new base. The
funnel refresh, whose records are narrow, writes the deltas of all commits to
come in one pass over the landed rows and then makes the commits in order.

A commit covers one or more consecutive daily batches. Newest-wins merging
is associative and commutative, so merging several days in one job gives
the same table as merging them one by one; the commit log still names
every day. After a stop, the next run reads the last commit and resumes at
the first day it does not cover. Writes are idempotent: redoing an
uncommitted step overwrites the same files, and deltas without a commit are
never read as part of the table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recruitlens.operators.dedupe import current_version_order, keep_first
from recruitlens.operators import funnel as fn
from recruitlens.plans.funnel import FUNNEL_COLUMNS, FUNNEL_DIMS
from recruitlens.session import materialize, sub_path
from recruitlens.sources.tables import Tables

UPSERT_COLUMNS = ("enrolment_id", "participant_id", "study_id", "status", "status_ts", "loaded_at")
COMMIT_SCHEMA = "version long, first_batch date, last_batch date, batches int, base long"
COMPACT_EVERY = 8


def merge_newest(target: DataFrame | None, batch: DataFrame, keys: Sequence[str] = ("enrolment_id",)) -> DataFrame:
    """Merge a batch into a target keyed by ``keys``: a row replaces the stored one if its load time is
    later, or equal with a later status time, or both equal with a greater status."""
    rows = batch if target is None else target.unionByName(batch)
    return keep_first(rows, keys, current_version_order())


def batch_dates(landed: DataFrame, col: str = "loaded_at") -> list[dt.date]:
    """The batch days present in the landed rows (one small value per day)."""
    return sorted(r[0] for r in landed.select(F.to_date(col).alias("d")).distinct().collect() if r[0] is not None)


def last_commit(spark: SparkSession, state: str):
    """(version, last batch day, base version) of the latest commit, or (0, None, 0) before the first."""
    try:
        log = spark.read.schema(COMMIT_SCHEMA).json(sub_path(state, "commits"))
        row = log.orderBy(F.col("version").desc()).limit(1).collect()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return 0, None, 0
        raise
    return (row[0]["version"], row[0]["last_batch"], row[0]["base"]) if row else (0, None, 0)


def _commit(spark: SparkSession, state: str, version: int, days: Sequence[dt.date], base: int) -> None:
    record = spark.createDataFrame([(version, days[0], days[-1], len(days), base)], COMMIT_SCHEMA)
    record.coalesce(1).write.mode("append").json(sub_path(state, "commits"))


def _delta_path(state: str, version: int) -> str:
    return sub_path(state, "delta", f"v={version}")


def _base_path(state: str, version: int) -> str:
    return sub_path(state, "base", f"v={version}")


def current_as_of(spark: SparkSession, state: str, version: int, base: int) -> DataFrame | None:
    """The current table after commit ``version``: newest rows over the base and later deltas."""
    if version == 0:
        return None
    paths = ([_base_path(state, base)] if base > 0 else []) + [
        _delta_path(state, v) for v in range(base + 1, version + 1)]
    if len(paths) == 1 and base == version:
        return spark.read.parquet(paths[0])
    return keep_first(spark.read.parquet(*paths), ["enrolment_id"], current_version_order())


def read_current(spark: SparkSession, state: str) -> DataFrame | None:
    version, _, base = last_commit(spark, state)
    return current_as_of(spark, state, version, base)


def _groups(days: Sequence[dt.date], per_commit: int) -> list[list[dt.date]]:
    return [list(days[i:i + per_commit]) for i in range(0, len(days), per_commit)]


def write_deltas(landed: DataFrame, state: str, version: int, groups: Sequence[Sequence[dt.date]]) -> None:
    """Write the deltas of the commits after ``version``, one for each group of days, in one pass over the landed rows."""
    commits = [(day, v) for v, days in enumerate(groups, version + 1) for day in days]
    commit_of = landed.sparkSession.createDataFrame(commits, "_day date, v int")
    day = F.to_date("loaded_at")
    rows = (landed.where(day.between(F.lit(groups[0][0]), F.lit(groups[-1][-1])))
            .join(F.broadcast(commit_of), day == F.col("_day")).drop("_day"))
    (merge_newest(None, rows, ("v", "enrolment_id")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("v").parquet(sub_path(state, "delta")))


def upsert_batches(spark: SparkSession, landed: DataFrame, state: str, days_per_commit: int = 31,
                   stop_after: int | None = None, on_deltas=None, on_commit=None,
                   compact_every: int = COMPACT_EVERY, landed_days: Sequence[dt.date] | None = None) -> DataFrame:
    """Merge landed rows into the stored current table batch by batch, in day order.

    The last committed day is merged again, since more of its rows may have
    landed after that commit; merging a row twice changes nothing.

    Each commit adds the batch's newest row per key as a delta; every
    ``compact_every`` commits the base and deltas are folded into a new
    base. ``stop_after`` ends the run after that many commits (a planned
    stop); ``on_commit(version, days, base, new_base)`` runs before each
    commit is recorded. With ``on_deltas`` the deltas of all commits are
    written first, in one pass whose tasks sort all columns of their landed
    rows; then ``on_deltas(version, base, last)`` runs for the commits from
    ``version + 1`` to ``last``. ``landed_days`` are the batch days of the
    landed rows where the caller has them. Returns the current table of the
    last commit.
    """
    version, last, base = last_commit(spark, state)
    landed_days = batch_dates(landed) if landed_days is None else landed_days
    groups = _groups([d for d in landed_days if last is None or d >= last], days_per_commit)[:stop_after]
    if on_deltas is not None and groups:
        write_deltas(landed, state, version, groups)
        on_deltas(version, base, version + len(groups))
    for days in groups:
        if on_deltas is None:
            batch = landed.where(F.to_date("loaded_at").between(F.lit(days[0]), F.lit(days[-1])))
            merge_newest(None, batch).write.mode("overwrite").parquet(_delta_path(state, version + 1))
        new_base = base
        if (version + 1) % compact_every == 0:
            current_as_of(spark, state, version + 1, base).write.mode("overwrite").parquet(
                _base_path(state, version + 1))
            new_base = version + 1
        if on_commit is not None:
            on_commit(version, days, base, new_base)
        _commit(spark, state, version + 1, days, new_base)
        version, base = version + 1, new_base
    return read_current(spark, state)


def upsert_enrolments_into(spark: SparkSession, root: str, state: str, days_per_commit: int = 31,
                           stop_after: int | None = None, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Merge the landed referral records under ``root`` into the current table kept in ``state``."""
    landed = Tables(spark, root).enrolments
    current = upsert_batches(spark, landed, state, days_per_commit, stop_after, compact_every=compact_every)
    return current.select(*UPSERT_COLUMNS)


# --- funnel refresh ------------------------------------------------------

def _month(c) -> F.Column:
    return F.date_format(F.to_date(c), "yyyy-MM")


# What the funnel reads of a referral record, and what tells its versions apart.
REFRESH_COLUMNS = (
    "enrolment_id", "participant_id", "screening_id", "study_id", "site_id", "attribution_id", "ref_ts", "utm_source",
    "status", "status_ts", "visit_scheduled_date", "visit_scheduled_ind", "visit_date", "visit_ind", "consent_date",
    "consent_code", "randomized_date", "loaded_at")
MOVED_SCHEMA = "enrolment_id long, ref_month string, v int"
# Dates that count in the funnel only by being there.
SIGNAL_DATES = ("visit_scheduled_date", "visit_date", "consent_date", "randomized_date")


def refresh_records(enrolments: DataFrame) -> DataFrame:
    """Referral records with only the detail that the funnel counts: the day of the referral, and whether a signal date
    is there. They are stored and shuffled with every commit, and equal values take little room."""
    there = {c: F.when(F.col(c).isNotNull(), F.lit("1970-01-01").cast("date")) for c in SIGNAL_DATES}
    day = F.to_date("ref_ts").cast("timestamp_ntz")
    return enrolments.select(*REFRESH_COLUMNS).withColumns({**there, "ref_ts": day})


def _stored_versions(spark: SparkSession, state: str, version: int, base: int) -> DataFrame | None:
    """Every stored row up to commit ``version``, with its referral month; some are replaced by later ones."""
    paths = ([_base_path(state, base)] if base > 0 else []) + [_delta_path(state, v) for v in range(base + 1, version + 1)]
    return spark.read.parquet(*paths).withColumn("ref_month", _month("ref_ts")) if paths else None


def versions_of_months(stored: DataFrame, moved: DataFrame, months: Sequence[str]) -> DataFrame:
    """The stored rows that decide which referrals are current in ``months``: those of the months, and of referrals
    that ever moved to another month also the rest."""
    inside = F.coalesce(F.col("ref_month").isin(*months), F.lit(False))
    elsewhere = stored.where(~inside).join(moved.select("enrolment_id").distinct(), "enrolment_id", "left_semi")
    return stored.where(inside).unionByName(elsewhere)


def write_moves(spark: SparkSession, state: str, version: int, base: int, last: int) -> None:
    """Store for the commits from ``version + 1`` to ``last`` which referrals have another month than in an earlier
    commit, with that earlier month. The deltas of these commits must be there."""
    new = (spark.read.parquet(sub_path(state, "delta")).where(F.col("v").between(version + 1, last))
           .select("enrolment_id", F.col("v").cast("int").alias("v"), _month("ref_ts").alias("ref_month")))
    earlier = new
    stored = _stored_versions(spark, state, version, base)
    if stored is not None:
        earlier = new.unionByName(stored.select("enrolment_id", F.lit(version).alias("v"), "ref_month"))
    later = new.select("enrolment_id", "v", F.col("ref_month").alias("_new_month"))
    (earlier.withColumnRenamed("v", "_earlier_v").join(later, "enrolment_id")
     .where((F.col("_earlier_v") < F.col("v")) & ~F.col("ref_month").eqNullSafe(F.col("_new_month")))
     .select("enrolment_id", "ref_month", "v").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("v").parquet(sub_path(state, "moved")))


def refresh_funnel_months(spark: SparkSession, state: str, version: int, base: int, batch_months: DataFrame,
                          tables: Tables, history: DataFrame, trial: DataFrame) -> None:
    """Recompute the funnel for every referral month that commit ``version`` touched.

    Touched months are those of the batch's rows (``batch_months``) and of the
    stored versions they replace. Only rows that matter for these months are
    shuffled, and only these month partitions are overwritten; a touched month
    that ends up empty gets one placeholder row with no referrals, which
    readers skip. ``history`` and ``trial`` are the change-log and trial keys
    of ``referral_rows``.
    """
    moved = spark.read.schema(MOVED_SCHEMA).parquet(sub_path(state, "moved")).where(F.col("v") <= version)
    touched = batch_months.unionByName(moved.where(F.col("v") == version).select("ref_month"))
    months = [r[0] for r in touched.where(F.col("ref_month").isNotNull()).distinct().collect()]
    if not months:
        return
    scoped = versions_of_months(_stored_versions(spark, state, version, base), moved, months)
    rows = fn.referral_rows(scoped, tables.status_log, tables.trial_records, tables.sites, tables.campaigns, trial, history)
    counts = fn.funnel_counts(rows.where(F.col("ref_month").isin(*months)), FUNNEL_DIMS).select(*FUNNEL_COLUMNS)
    counts = counts.withColumn("ref_month", F.date_format("ref_date", "yyyy-MM"))
    empty = spark.createDataFrame([(m,) for m in months], "ref_month string")
    placeholders = empty.select(*[F.lit(None).cast(counts.schema[c].dataType).alias(c) for c in FUNNEL_COLUMNS],
                                "ref_month").withColumn("referrals", F.lit(0).cast("long"))
    (counts.unionByName(placeholders).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("ref_month")
     .parquet(sub_path(state, "funnel")))


def read_funnel_table(spark: SparkSession, state: str) -> DataFrame:
    return (spark.read.parquet(sub_path(state, "funnel")).where(F.col("referrals") > 0)
            .select(*FUNNEL_COLUMNS))


def refresh_funnel(spark: SparkSession, root: str, state: str, days_per_commit: int = 31,
                   stop_after: int | None = None, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Keep the month-partitioned funnel table current as landed batches are merged.

    What every commit needs of the landed rows, the change log and the trial records is read once for the run.
    """
    t = Tables(spark, root)
    landed = refresh_records(t.enrolments)
    day_months = materialize(landed.select(F.to_date("loaded_at").alias("loaded_at"), _month("ref_ts").alias("ref_month"))
                             .distinct())
    history = materialize(fn.history_keys(t.status_log))
    trial = materialize(fn.randomized_trial_keys(t.trial_records))

    def on_deltas(version, base, last):
        write_moves(spark, state, version, base, last)

    def on_commit(version, days, base, new_base):
        batch_months = day_months.where(F.col("loaded_at").between(F.lit(days[0]), F.lit(days[-1]))).select("ref_month")
        refresh_funnel_months(spark, state, version + 1, new_base, batch_months, t, history, trial)

    upsert_batches(spark, landed, state, days_per_commit, stop_after, on_deltas, on_commit, compact_every,
                   batch_dates(day_months))
    return read_funnel_table(spark, state)



# Daily batches merged per commit by the registered jobs: a quarter of days.
QUERY_DAYS_PER_COMMIT = 92


def _fresh_state(spark: SparkSession, job: str) -> str:
    import uuid
    from recruitlens.session import checkpoint_root
    return sub_path(checkpoint_root(spark), job, uuid.uuid4().hex)


def upsert_enrolments(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Merge every landed daily batch into a fresh current-enrolment table and return it."""
    return upsert_enrolments_into(spark, root, state or _fresh_state(spark, "upsert_enrolments"),
                                  days_per_commit=QUERY_DAYS_PER_COMMIT)


def funnel_incremental_refresh(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Build the month-partitioned funnel table batch by batch and return it."""
    return refresh_funnel(spark, root, state or _fresh_state(spark, "funnel_refresh"),
                          days_per_commit=QUERY_DAYS_PER_COMMIT)
