"""Referral-level jobs: landing, code repair, campaign tags, site tiers, stage timing and work queues."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recruitlens.functions.columns import safe_div, strip_ws
from recruitlens.operators.aggregates import distinct_counts
from recruitlens.operators.dedupe import current_enrolments, current_version_order, keep_first
from recruitlens.operators.funnel import normalized_gender
from recruitlens.operators.ranking import rank_within
from recruitlens.session import materialize
from recruitlens.sources.tables import Tables

VALID_GENDER_CODES = ("F", "M", "U")
WAITING_STATUSES = ("Received", "Pending Referral")
DEFAULT_AS_OF = dt.datetime(2025, 1, 1)
MICROS_PER_DAY = 86_400_000_000


def _current(spark: SparkSession, root: str) -> DataFrame:
    return current_enrolments(Tables(spark, root).enrolments).withColumn("protocol", strip_ws("study_id"))


# --- landing -------------------------------------------------------------

def validate_enrolments(enrolments: DataFrame, sites: DataFrame, projects: DataFrame,
                        min_age: int = 0, max_age: int = 110) -> DataFrame:
    """Tag each landed row with its first rejection reason (NULL when accepted).

    A row is rejected for a protocol no project has (trimmed on both
    sides), a missing or unknown site, a missing referral time, or an age
    outside [min_age, max_age]. Both lookups are small fixed tables.
    """
    known_protocols = projects.select(strip_ws("protocol").alias("_p")).distinct()
    known_sites = sites.select(F.col("site_id").alias("_s")).distinct()
    rows = enrolments.withColumn("protocol", strip_ws("study_id"))
    rows = (rows.join(known_protocols, rows["protocol"] == known_protocols["_p"], "left")
            .join(known_sites, rows["site_id"] == known_sites["_s"], "left"))
    reason = (F.when(F.col("_p").isNull(), F.lit("unknown protocol"))
              .when(F.col("site_id").isNull(), F.lit("missing site"))
              .when(F.col("_s").isNull(), F.lit("unknown site"))
              .when(F.col("ref_ts").isNull(), F.lit("missing referral time"))
              .when((F.col("age") < min_age) | (F.col("age") > max_age), F.lit("age out of range")))
    return rows.withColumn("reject_reason", reason).drop("_p", "_s")


def clean_enrolments(tagged: DataFrame) -> DataFrame:
    """The latest accepted version of each enrolment, conformed."""
    accepted = tagged.where(F.col("reject_reason").isNull())
    latest = keep_first(accepted, ["enrolment_id"], current_version_order())
    consent = F.when(F.col("consent_code").isNull(), F.lit(None).cast("boolean")).otherwise(
        F.lower(F.col("consent_code")).isin("true", "1"))
    return latest.select("enrolment_id", "participant_id", "protocol", "site_id", "ref_ts", "status",
                         consent.alias("consent"), normalized_gender("gender_code").alias("gender"),
                         "age", "loaded_at")


def ingest_enrolments(spark: SparkSession, root: str) -> DataFrame:
    """Validated, current and conformed referral records."""
    t = Tables(spark, root)
    return clean_enrolments(validate_enrolments(t.enrolments, t.sites, t.projects))


def land_enrolments(spark: SparkSession, root: str, clean_path: str, quarantine_path: str) -> None:
    """Write the clean referral table and the rejected rows with their reason."""
    t = Tables(spark, root)
    tagged = validate_enrolments(t.enrolments, t.sites, t.projects).persist()
    try:
        tagged.where(F.col("reject_reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
        clean_enrolments(tagged).write.mode("overwrite").parquet(clean_path)
    finally:
        tagged.unpersist()


# --- code repair ---------------------------------------------------------

def default_gender_rules(valid: Sequence[str] = VALID_GENDER_CODES) -> list[tuple[Column, Column]]:
    """One rule: a code that is valid once upper-cased and trimmed becomes that form."""
    fixed = F.upper(strip_ws("gender_code"))
    return [(fixed.isin(*valid), fixed)]


def repair_codes(df: DataFrame, col: str, valid: Sequence[str],
                 rules: Sequence[tuple[Column, Column]], out: str) -> DataFrame:
    """Keep valid codes and NULL; otherwise the first rule whose condition holds gives the value,
    and with no rule holding the code stays as stored."""
    expr = None
    for cond, value in rules:
        c = F.coalesce(cond, F.lit(False))
        expr = F.when(c, value) if expr is None else expr.when(c, value)
    repaired = F.col(col) if expr is None else expr.otherwise(F.col(col))
    return df.withColumn(out, F.when(F.col(col).isNull() | F.col(col).isin(*valid), F.col(col)).otherwise(repaired))


def repair_gender_codes(spark: SparkSession, root: str, valid: Sequence[str] = VALID_GENDER_CODES,
                        rules: Sequence[tuple[Column, Column]] | None = None) -> DataFrame:
    """Every referral row with its gender code repaired by ordered rules."""
    rules = default_gender_rules(valid) if rules is None else rules
    rows = Tables(spark, root).enrolments.select("enrolment_id", "loaded_at", "gender_code")
    return repair_codes(rows, "gender_code", valid, rules, "gender_repaired")


# --- referral reports ----------------------------------------------------

def utm_campaign_referrals(spark: SparkSession, root: str) -> DataFrame:
    """Referrals, consents and randomizations per tracked source, medium and campaign tag."""
    cur = _current(spark, root).select(
        "protocol", "participant_id", "consent_date", "randomized_date",
        F.lower(strip_ws("utm_source")).alias("source"),
        F.replace(F.lower(F.col("utm_medium")), F.lit(" "), F.lit("_")).alias("medium"),
        F.col("utm_campaign").alias("campaign"))
    test = F.coalesce(F.col("source").contains("test") | F.col("source").contains("uat"), F.lit(False))
    counts = distinct_counts(cur.where(~test), ["protocol", "source", "medium", "campaign"], "participant_id",
                             {"consented": F.col("consent_date").isNotNull(),
                              "randomized": F.col("randomized_date").isNotNull()})
    return counts.select("protocol", "source", "medium", "campaign", "referrals", "consented", "randomized")


def site_performance_tiers(spark: SparkSession, root: str, min_referrals: int = 10) -> DataFrame:
    """Sites ranked within their protocol by randomization rate, under-performers flagged."""
    t = Tables(spark, root)
    cur = _current(spark, root).join(t.sites.select("site_id"), "site_id", "left_semi")
    counts = distinct_counts(cur, ["protocol", "site_id"], "participant_id",
                             {"randomized": F.col("randomized_date").isNotNull()})
    kept = counts.where(F.col("referrals") >= min_referrals).withColumn("rate", safe_div("randomized", "referrals"))
    by_protocol = Window.partitionBy("protocol")
    pooled = F.sum("randomized").over(by_protocol) / F.sum("referrals").over(by_protocol)
    order = Window.partitionBy("protocol").orderBy(F.col("rate").desc(), F.col("referrals").desc(),
                                                   F.col("site_id").asc())
    return kept.select("protocol", "site_id", "referrals", "randomized", "rate",
                       F.row_number().over(order).cast("int").alias("rank"),
                       F.coalesce(F.col("rate") < F.lit(0.5) * pooled, F.lit(False)).alias("under"))


STAGE_DATES = (("fov", "visit_date"), ("consent", "consent_date"), ("rand", "randomized_date"))


def stage_days(cur: DataFrame) -> DataFrame:
    """(protocol, stage, days) for every current referral and stage whose date is set."""
    ref_date = F.to_date("ref_ts")
    stages = F.array(*[F.struct(F.lit(s).alias("stage"), F.datediff(F.col(c), ref_date).alias("days"))
                       for s, c in STAGE_DATES])
    return (cur.select("protocol", F.explode(stages).alias("s"))
            .select("protocol", "s.stage", "s.days").where(F.col("days").isNotNull()))


def days_to_stage(spark: SparkSession, root: str) -> DataFrame:
    """Exact distribution of days from referral to first visit, consent and randomization per protocol.

    Medians and 90th percentiles are the smallest values whose cumulative
    share reaches 0.5 and 0.9. The percentile aggregate keeps one counter
    per distinct day value, so even a very large protocol needs little memory.
    """
    days = stage_days(_current(spark, root))
    return days.groupBy("protocol", "stage").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("days").alias("mean_days"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY days)").cast("int").alias("median_days"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY days)").cast("int").alias("p90_days"))


def approx_days_to_consent(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of days from referral to consent per protocol and campaign channel."""
    t = Tables(spark, root)
    cur = _current(spark, root).join(t.campaigns.select("attribution_id", "channel"), "attribution_id", "left")
    days = cur.select("protocol", "channel",
                      F.datediff(F.col("consent_date"), F.to_date("ref_ts")).alias("days")).where(
        F.col("days").isNotNull())
    q = F.percentile_approx("days", [0.25, 0.5, 0.75], accuracy)
    return (days.groupBy("protocol", "channel").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("protocol", "channel", "n", F.col("_q")[0].cast("int").alias("p25"),
                    F.col("_q")[1].cast("int").alias("p50"), F.col("_q")[2].cast("int").alias("p75")))


def stale_referrals(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                    max_days: int = 7) -> DataFrame:
    """Referrals still waiting for first contact after ``max_days`` whole days, ranked per site."""
    t = Tables(spark, root)
    as_of_c = F.lit(as_of).cast("timestamp_ntz")
    waited = F.floor((F.unix_micros(as_of_c.cast("timestamp")) - F.unix_micros(F.col("ref_ts").cast("timestamp")))
                     / F.lit(MICROS_PER_DAY)).cast("int")
    cur = (_current(spark, root).where(F.col("status").isin(*WAITING_STATUSES) & (F.col("ref_ts") <= as_of_c))
           .withColumn("days_waiting", waited).where(F.col("days_waiting") > max_days))
    named = cur.join(t.sites.select("site_id", F.col("name").alias("site_name")), "site_id", "left")
    ranked = rank_within(materialize(named), "site_id", "days_waiting", "enrolment_id")
    return ranked.select("enrolment_id", "site_id", "site_name", "protocol", "days_waiting", "rank")


def repeat_referrals(spark: SparkSession, root: str) -> DataFrame:
    """Participants referred more than once to the same protocol, with first and last referral."""
    cur = _current(spark, root)
    return (cur.groupBy("participant_id", "protocol")
            .agg(F.count(F.lit(1)).alias("enrolments"), F.min("ref_ts").alias("first_ref"),
                 F.max("ref_ts").alias("last_ref"), F.count_distinct("site_id").alias("sites"))
            .where(F.col("enrolments") > 1))
