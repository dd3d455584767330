"""Funnel jobs: daily, weekly, age, demographic and channel views of the referral funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recruitlens.functions.columns import safe_div, strip_ws
from recruitlens.operators import funnel as fn
from recruitlens.operators.dedupe import current_enrolments
from recruitlens.session import materialize
from recruitlens.sources.tables import Tables

FUNNEL_DIMS = ("protocol", "ref_date", "channel", "site_number", "country_code")
FUNNEL_COLUMNS = (*FUNNEL_DIMS, "referrals", *fn.STAGES)


def funnel_rows(spark: SparkSession, root: str, trial: DataFrame | None = None) -> DataFrame:
    """Current, non-test referrals of the tables under ``root`` with stage flags."""
    t = Tables(spark, root)
    return fn.referral_rows(t.enrolments, t.status_log, t.trial_records, t.sites, t.campaigns, trial)


def referral_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Daily funnel: distinct participants per protocol, day, channel and site, per stage."""
    counts = fn.funnel_counts(funnel_rows(spark, root), FUNNEL_DIMS)
    return counts.select(*FUNNEL_COLUMNS)


def write_funnel_table(counts: DataFrame, path: str) -> None:
    """Store funnel counts partitioned by referral month.

    With dynamic partition overwrite only the months present in ``counts``
    are replaced, which is what an incremental refresh relies on.
    """
    (counts.withColumn("ref_month", F.date_format("ref_date", "yyyy-MM"))
     .write.mode("overwrite").partitionBy("ref_month").parquet(path))


def funnel_age_bands(spark: SparkSession, root: str) -> DataFrame:
    """Funnel counts per protocol and participant age band."""
    rows = fn.with_age_band(funnel_rows(spark, root))
    counts = fn.funnel_counts(rows, ["protocol", "age_band"],
                              stages=("fov", "consented", "randomized"))
    return counts.select("protocol", "age_band", "referrals", "fov", "consented", "randomized")


def weekly_funnel_by_site(spark: SparkSession, root: str, week_rule: str = "monday_after") -> DataFrame:
    """Funnel counts per protocol, site and week; distinct within the week."""
    rows = funnel_rows(spark, root).withColumn("week_label", fn.week_label("ref_date", week_rule))
    counts = fn.funnel_counts(rows, ["protocol", "site_number", "week_label"],
                              stages=("fov", "consented", "randomized"))
    return counts.select("protocol", "site_number", "week_label", "referrals", "fov",
                         "consented", "randomized")


def stage_conversion_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Stage-to-stage conversion per protocol and channel over the whole period."""
    counts = fn.funnel_counts(funnel_rows(spark, root), ["protocol", "channel"],
                              stages=("contact_successful", "fov", "consented", "randomized"))
    rates = fn.conversion_rates(counts, {
        "contact_rate": ("contact_successful", "referrals"),
        "fov_rate": ("fov", "referrals"),
        "consent_rate": ("consented", "fov"),
        "rand_rate": ("randomized", "consented"),
    })
    return rates.select("protocol", "channel", "referrals", "contact_successful", "fov",
                        "consented", "randomized", "contact_rate", "fov_rate",
                        "consent_rate", "rand_rate")


def demographic_rows(rows: DataFrame, trial_records: DataFrame) -> DataFrame:
    """Add harmonised race, ethnicity and gender to referral rows."""
    trial = fn.trial_demographics(trial_records)
    keyed = rows.withColumn(
        "_e_pid", fn.spread_null_key(fn.hyphen_free("screening_id"), F.col("enrolment_id")))
    joined = keyed.join(trial, (keyed["protocol"] == trial["_t_protocol"])
                        & (keyed["_e_pid"] == trial["_t_pid"]), "left")
    out = fn.harmonize_demographics(joined)
    return (out.withColumn("gender", fn.normalized_gender("gender_code"))
            .drop("_t_protocol", "_t_pid", "_e_pid", "_t_race", "_t_ethnicity"))


def funnel_by_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Funnel per protocol by harmonised race, ethnicity and gender, with each group's share."""
    t = Tables(spark, root)
    dims = ["protocol", "race", "ethnicity", "gender"]
    rows = demographic_rows(funnel_rows(spark, root), t.trial_records)
    # One row for each participant and group: both counts below read it, and the referrals are joined once.
    rows = materialize(rows.where(F.col("participant_id").isNotNull()).groupBy(*dims, "participant_id").agg(
        F.bool_or("consented").alias("consented"), F.bool_or("randomized").alias("randomized")))
    counts = fn.funnel_counts(rows, dims,
                              stages=("consented", "randomized"))
    protocol_people = (rows.groupBy("protocol")
                       .agg(F.count_distinct("participant_id").alias("_protocol_referrals")))
    return (counts.join(protocol_people, "protocol", "left")
            .withColumn("share", safe_div("referrals", "_protocol_referrals"))
            .select("protocol", "race", "ethnicity", "gender", "referrals", "consented",
                    "randomized", "share"))


DETAIL_DIMS = ("protocol", "ref_date", "week_label", "utm_source", "utm_medium", "visit_scheduled_date",
               "visit_date", "consent_date", "randomized_on", "gender", "age_band", "site_name",
               "site_number", "site_country", "country_code", "site_city", "site_state", "site_zip",
               "channel", "vendor", "race", "ethnicity")
DETAIL_STAGES = (*fn.STAGES, *(name for name, _ in fn.STATUS_MEASURES))


def referral_funnel_detail(spark: SparkSession, root: str, week_rule: str = "monday_after") -> DataFrame:
    """The wide funnel report: distinct participants per stage and per current status over every
    referral, site, campaign and demographic attribute, with the mean days unprocessed.

    Rows are the referral funnel's (current, non-test referrals). The randomization date is the
    trial system's earliest, else the enrolment date, else the referral system's; race and
    ethnicity are harmonised from the trial record or the coded answers.
    """
    t = Tables(spark, root)
    rows = funnel_rows(spark, root, trial=fn.trial_attributes(t.trial_records))
    detail = fn.harmonize_demographics(rows).withColumns({
        "week_label": fn.week_label("ref_date", week_rule),
        "randomized_on": fn.randomized_on(),
        "gender": fn.normalized_gender("gender_code"),
        "age_band": fn.age_band("age"),
        "vendor": F.col("campaign_vendor"),
        **{name: F.coalesce(F.col("status") == F.lit(status), F.lit(False))
           for name, status in fn.STATUS_MEASURES},
    })
    counts = fn.funnel_counts(detail, DETAIL_DIMS, DETAIL_STAGES, averages=("days_unprocessed",))
    return counts.select(*DETAIL_DIMS, "referrals", *DETAIL_STAGES, "avg_days_unprocessed")


def harmonized_demographics(spark: SparkSession, root: str) -> DataFrame:
    """One race and one ethnicity per current referral record."""
    t = Tables(spark, root)
    cur = current_enrolments(t.enrolments).withColumn("protocol", strip_ws("study_id"))
    out = demographic_rows(cur, t.trial_records)
    return out.select("enrolment_id", "race", "ethnicity")


def status_history(spark: SparkSession, root: str) -> DataFrame:
    """Comma-joined earlier statuses past first contact, per enrolment."""
    return fn.status_history(Tables(spark, root).status_log)


def site_tier_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Funnel counts per site tier colour, to judge which site tiers deliver referrals and randomizations.

    Counts distinct participants over the referral funnel's rows at the
    sites of each colour; ``sites`` counts the sites of that colour with
    at least one referral.
    """
    from recruitlens.operators.aggregates import distinct_counts
    from recruitlens.operators.sites import tier_colour
    t = Tables(spark, root)
    colours = t.sites.select("site_id", tier_colour().alias("colour"))
    stages = ("fov", "consented", "randomized")
    rows = materialize(funnel_rows(spark, root).join(colours, "site_id", "inner")
                       .groupBy("colour", "site_id", "participant_id").agg(*[F.bool_or(s).alias(s) for s in stages]))
    counts = distinct_counts(rows, ["colour"], "participant_id",
                             {s: F.col(s) for s in stages})
    active = rows.groupBy("colour").agg(F.count_distinct("site_id").alias("sites"))
    return (counts.join(active, "colour", "left")
            .select("colour", "sites", "referrals", "fov", "consented", "randomized",
                    safe_div("randomized", "referrals").alias("rand_rate")))
