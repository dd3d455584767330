"""Landed referral records: what became of each one, and how long referrals stay in a status."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recruitlens.functions.columns import ci_contains, strip_ws
from recruitlens.operators.dedupe import current_enrolments

DAY_SECONDS = 86_400.0


def record_fates(enrolments: DataFrame, sites: DataFrame) -> DataFrame:
    """Landed records per protocol and fate: counted by the funnel, or left out and why.

    Repeated deliveries are folded into one row with their number first, so
    a record that landed over and over is no burden to the steps after.
    """
    versions = enrolments.groupBy("enrolment_id", "loaded_at").agg(
        F.count(F.lit(1)).alias("_n"),
        F.first(F.struct("study_id", "site_id", "utm_source", "participant_id")).alias("_row"))
    latest = F.max("loaded_at").over(Window.partitionBy("enrolment_id"))
    versions = versions.withColumn("_superseded", F.col("loaded_at") < latest).select(
        "enrolment_id", "_n", "_superseded", "_row.*")
    names = sites.select("site_id", F.lit(True).alias("_known"), F.col("name").alias("_name"))
    source = F.coalesce(ci_contains("utm_source", "test") | ci_contains("utm_source", "uat"), F.lit(False))
    fate = (F.when(F.col("_superseded"), "superseded").when(F.col("_known").isNull(), "unknown site")
            .when(F.col("_name").isNull(), "unnamed site").when(ci_contains("_name", "test"), "test site")
            .when(source, "test traffic").otherwise("counted"))
    both = F.array(F.struct(fate.alias("fate"), F.lit(1).cast("long").alias("records")),
                   F.struct(F.lit("repeat").alias("fate"), (F.col("_n") - 1).alias("records")))
    rows = (versions.join(names, "site_id", "left")
            .select(strip_ws("study_id").alias("protocol"), "enrolment_id", "participant_id", F.inline(both))
            .where("records > 0"))
    # Each row stands for its enrolment and for its participant; one aggregate then counts both.
    who = F.array(F.struct(F.lit(True).alias("own"), F.col("enrolment_id").cast("string").alias("id"), "records"),
                  F.struct(F.lit(False).alias("own"), F.col("participant_id").alias("id"), F.lit(0).cast("long").alias("records")))
    ids = (rows.select("protocol", "fate", F.inline(who)).groupBy("protocol", "fate", "own", "id")
           .agg(F.sum("records").alias("records")))
    return ids.groupBy("protocol", "fate").agg(
        F.sum("records").alias("records"), F.count_if("own").alias("enrolments"),
        F.count_if(~F.col("own") & F.col("id").isNotNull()).alias("participants"))


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, shares: Mapping[str, float],
                    width: float = 1.0) -> DataFrame:
    """The smallest value of each group whose cumulative share reaches the given ones, as named columns.

    Values are counted in buckets of ``width`` first. The counts show in which
    bucket each quantile lies and at which place, so only the values of those
    buckets are ordered, and no task holds a whole group. NULL keys are a
    group of their own; NULL values don't count.
    """
    bucketed = df.where(F.col(value).isNotNull()).select(
        *keys, F.col(value).alias("_value"), F.floor(F.col(value) / width).alias("_bucket"))
    counts = bucketed.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    rising = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumns({"_before": F.coalesce(F.sum("_n").over(rising), F.lit(0)),
                                 "_all": F.sum("_n").over(Window.partitionBy(*keys))})
    # Shares are compared as decimals: 0.9 of 10 values is the ninth.
    places = F.array(*[F.struct(F.lit(name).alias("_name"), F.ceil(
        F.lit(str(share)).cast("decimal(10,6)") * F.col("_all")).cast("long").alias("_place")) for name, share in shares.items()])
    wanted = (counts.select(*keys, "_bucket", "_n", "_before", F.inline(places))
              .where((F.col("_place") > F.col("_before")) & (F.col("_place") <= F.col("_before") + F.col("_n")))
              .groupBy(*keys, "_bucket").agg(F.map_from_entries(F.collect_list(F.struct(
                  "_name", F.col("_place") - F.col("_before")))).alias("_places")))
    wanted = wanted.withColumnsRenamed({k: f"_of_{k}" for k in (*keys, "_bucket")})
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in (*keys, "_bucket")]
    order = Window.partitionBy(*keys, "_bucket").orderBy("_value")
    found = bucketed.join(wanted, _all(same))
    found = found.withColumn("_nth", F.row_number().over(order))
    return found.groupBy(*keys).agg(*[
        F.max(F.when(F.try_element_at("_places", F.lit(name)) == F.col("_nth"), F.col("_value"))).alias(name) for name in shares])


def _all(conditions: Sequence[Column]) -> Column:
    result = conditions[0]
    for c in conditions[1:]:
        result = result & c
    return result


def status_stays(enrolments: DataFrame, status_log: DataFrame, as_of) -> DataFrame:
    """Every stay of a current referral in a status: protocol, status, days and whether it lasts to ``as_of``.

    Each logged change ends the stay in the old value that began at the change before, or at the referral.
    """
    until = F.lit(as_of).cast("timestamp_ntz")
    referrals = (current_enrolments(enrolments).where(F.col("ref_ts") <= until)
                 .select("enrolment_id", strip_ws("study_id").alias("protocol"), "ref_ts", "status"))
    changes = (status_log.where(F.col("field") == "status")
               .groupBy("enrolment_id", "old_value", "changed_at").agg(F.min("log_id").alias("log_id")))
    changes = (changes.join(referrals, "enrolment_id")
               .where((F.col("changed_at") >= F.col("ref_ts")) & (F.col("changed_at") <= until))
               .select("enrolment_id", "protocol", "ref_ts", F.col("old_value").alias("status"), "changed_at", "log_id"))
    before = F.lag("changed_at").over(Window.partitionBy("enrolment_id").orderBy("changed_at", "log_id"))
    ended = changes.select("protocol", "status", F.coalesce(before, "ref_ts").alias("since"), F.col("changed_at").alias("until"),
                           F.lit(False).alias("open"))
    last = changes.groupBy("enrolment_id").agg(F.max("changed_at").alias("last"))
    waiting = referrals.join(last, "enrolment_id", "left").select(
        "protocol", "status", F.coalesce("last", "ref_ts").alias("since"), until.alias("until"), F.lit(True).alias("open"))
    seconds = F.timestamp_diff("MICROSECOND", F.col("since"), F.col("until")) / 1e6
    return ended.union(waiting).select("protocol", "status", (seconds / DAY_SECONDS).alias("days"), "open")


def status_dwell(stays: DataFrame) -> DataFrame:
    """How long referrals stay in each status per protocol, and how many are waiting there."""
    keys = ["protocol", "status"]
    ended, waiting = F.when(~F.col("open"), F.col("days")), F.when(F.col("open"), F.col("days"))
    counts = stays.groupBy(*keys).agg(F.count(ended).alias("stays"), F.avg(ended).alias("mean_days"),
                                      F.count(waiting).alias("open_stays"), F.avg(waiting).alias("open_mean_days"))
    spread = exact_quantiles(stays.where(~F.col("open")), keys, "days", {"median_days": 0.5, "p90_days": 0.9})
    spread = spread.withColumnsRenamed({k: f"_of_{k}" for k in keys})
    joined = counts.join(spread, _all([F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]), "left")
    return joined.select(*keys, "stays", "mean_days", "median_days", "p90_days", "open_stays", "open_mean_days")
