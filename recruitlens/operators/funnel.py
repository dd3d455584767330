"""Referral funnel: exclusions, stage signals, demographics and distinct counts.

The funnel counts distinct participants per group and stage. Counting is
done in two levels (one row per group and participant with a flag per stage,
then ``count_if`` per group), which avoids the row copies Spark makes when a
query holds many ``count(DISTINCT ...)`` expressions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recruitlens.functions.columns import (
    ci_contains, norm_channel, strip_ws, title_case)
from recruitlens.operators.dedupe import current_enrolments, keep_first

# CRM statuses a referral holds before anyone has tried to reach the person.
EARLY_STATUSES = ("Received", "Pending Referral", "Failed Referral", "Excluded from Referring")
# Statuses that say a contact was tried but not that it succeeded.
UNREACHED_STATUSES = ("Contact Attempted", "Unable to Reach")
# Earlier statuses the change-log history leaves out: those before first contact.
PRE_CONTACT_STATUSES = (
    "Received", "Contact Attempt in Progress", "Unable to Reach", "Referral Accepted",
    "Contact Attempted")
# Age bands of the funnel, left-closed at each edge and open at both ends.
FUNNEL_AGE_BANDS = ((None, 18, "< 18"), (18, 25, "18 - 24"), (25, 35, "25 - 34"),
                    (35, 45, "35 - 44"), (45, 55, "45 - 54"), (55, 65, "55 - 64"),
                    (65, None, "65+"))
# Current statuses the detail funnel counts on their own: output name and status.
STATUS_MEASURES = (("screen_failed", "Screen Failed"), ("pre_review_failed", "Pre-review Failed"),
                   ("not_suitable", "Contacted - Not Suitable"), ("unable_to_reach", "Unable to Reach"),
                   ("enrolled", "Enrolled"), ("completed", "Completed"), ("dropped", "Dropped"))
# Funnel stages in order and the output name of each distinct count.
STAGES = ("contact_attempted", "contact_successful", "fov_scheduled", "fov", "consented",
          "randomized")


def history_rows(log: DataFrame, field: str = "status",
                 ignore: Sequence[str] = PRE_CONTACT_STATUSES) -> DataFrame:
    """Change-log rows of ``field`` whose earlier value is present and past first contact."""
    return log.where((F.col("field") == F.lit(field)) & F.col("old_value").isNotNull()
                     & ~F.col("old_value").isin(*ignore))


def history_keys(log: DataFrame, field: str = "status",
                 ignore: Sequence[str] = PRE_CONTACT_STATUSES) -> DataFrame:
    """Enrolment ids that have a status history (one row each)."""
    return history_rows(log, field, ignore).select("enrolment_id").distinct()


def status_history(log: DataFrame, field: str = "status",
                   ignore: Sequence[str] = PRE_CONTACT_STATUSES) -> DataFrame:
    """Per enrolment, its earlier statuses past first contact, comma-joined.

    Values are sorted by code point; repeated log rows and values all stay.
    Rows are first counted per (enrolment, value), partially before the
    shuffle, so an enrolment with a very long change log reaches its task as
    one row per distinct status; the sorted (value, count) pairs are then
    expanded into the list.
    """
    counts = (history_rows(log, field, ignore)
              .groupBy("enrolment_id", "old_value").agg(F.count(F.lit(1)).alias("_n")))
    pairs = F.sort_array(F.collect_list(F.struct("old_value", "_n")))
    expanded = F.flatten(F.transform(pairs, lambda p: F.array_repeat(p["old_value"], p["_n"].cast("int"))))
    return counts.groupBy("enrolment_id").agg(F.array_join(expanded, ",").alias("status_history"))


def hyphen_free(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.translate(c, "-", "")


def spread_null_key(key: Column, salt: Column) -> Column:
    """Join key where NULL becomes a unique text that can match nothing.

    NULL keys of an outer join would all hash to one shuffle partition; this
    spreads them over all partitions without changing the join result.
    """
    return F.coalesce(key, F.concat(F.lit("\u0000"), salt.cast("string")))


def randomized_trial_keys(trial_records: DataFrame) -> DataFrame:
    """Distinct (protocol, hyphen-free patient id) of trial records with a randomization date."""
    return (trial_records
            .where(F.col("randomized_date").isNotNull() & F.col("patient_id").isNotNull())
            .select(F.col("protocol").alias("_t_protocol"),
                    hyphen_free("patient_id").alias("_t_pid"))
            .distinct()
            .withColumn("_trial_rand", F.lit(True)))


def exclude_test_referrals(df: DataFrame, site_name: str = "site_name",
                           source: str = "utm_source",
                           markers: Sequence[str] = ("test", "uat")) -> DataFrame:
    """Drop referrals to test sites or from test traffic.

    A row needs a named site without 'test' in its name, and a traffic source
    (when it has one) free of the markers, all compared case-insensitively.
    """
    bad_source = F.lit(False)
    for m in markers:
        bad_source = bad_source | F.coalesce(ci_contains(source, m), F.lit(False))
    return df.where(F.col(site_name).isNotNull() & ~ci_contains(site_name, "test") & ~bad_source)


def stage_flags(df: DataFrame, has_history: str = "has_history",
                trial_rand: str = "_trial_rand") -> DataFrame:
    """One boolean per funnel stage; NULL signals count as absent.

    A referral has a scheduled first office visit (FOV) when it carries a
    scheduled date or indicator, an FOV when it has a visit date or flag,
    consent when it has a consent date or a 'true' consent code, and a
    randomization from its own date or a randomized trial record. Contact was
    attempted on any of these signals or once the status has left the early
    statuses; it succeeded on the same signals except a visit alone, and the
    statuses that only record trying count only as 'Unable to Reach' with an
    earlier history.
    """
    status = F.col("status")
    sched = F.col("visit_scheduled_date").isNotNull() | F.coalesce(F.col("visit_scheduled_ind") == 1, F.lit(False))
    visit = F.col("visit_date").isNotNull() | F.coalesce(F.col("visit_ind"), F.lit(False))
    consent = F.col("consent_date").isNotNull() | F.coalesce(F.lower(F.col("consent_code")) == "true", F.lit(False))
    rand = F.col("randomized_date").isNotNull() | F.coalesce(F.col(trial_rand), F.lit(False))
    past_early = status.isNotNull() & ~status.isin(*EARLY_STATUSES)
    reached = status.isNotNull() & ~status.isin(*EARLY_STATUSES, *UNREACHED_STATUSES)
    unreached_with_history = (status == F.lit("Unable to Reach")) & F.col(has_history)
    flags = {
        "fov_scheduled": sched,
        "fov": visit,
        "consented": consent,
        "randomized": rand,
        "contact_attempted": sched | visit | consent | rand | F.coalesce(past_early, F.lit(False)),
        "contact_successful": sched | consent | rand | F.coalesce(reached, F.lit(False))
                              | F.coalesce(unreached_with_history, F.lit(False)),
    }
    return df.withColumns({k: F.coalesce(v, F.lit(False)) for k, v in flags.items()})


def age_band(c: str | Column, bands=FUNNEL_AGE_BANDS) -> Column:
    """Band label for an age; NULL age gives NULL."""
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for lo, hi, label in bands:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (c >= lo)
        if hi is not None:
            cond = cond & (c < hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def week_label(d: str | Column, week_rule: str = "monday_after") -> Column:
    """Week of a date as one date.

    Default: the Monday after the Sunday-to-Saturday week of the date.
    'sunday': the Sunday ending the Monday-to-Sunday week of the date.
    """
    d = F.col(d) if isinstance(d, str) else d
    if week_rule == "sunday":
        return F.date_add(d, 6 - F.weekday(d))
    return F.date_add(d, 9 - F.dayofweek(d))


def trial_demographics(trial_records: DataFrame) -> DataFrame:
    """One trial record per (protocol, hyphen-free patient id): the lowest record_id."""
    keyed = (trial_records.where(F.col("patient_id").isNotNull())
             .select(F.col("protocol").alias("_t_protocol"), hyphen_free("patient_id").alias("_t_pid"),
                     "record_id", F.col("race").alias("_t_race"), F.col("ethnicity").alias("_t_ethnicity")))
    return keep_first(keyed, ["_t_protocol", "_t_pid"], [F.col("record_id").asc()]).drop("record_id")


def trial_attributes(trial_records: DataFrame) -> DataFrame:
    """Per (protocol, hyphen-free patient id): race and ethnicity of the lowest record_id, the
    earliest randomization date of any of its records, and whether any has one (``_trial_rand``)."""
    keyed = (trial_records.where(F.col("patient_id").isNotNull())
             .groupBy(F.col("protocol").alias("_t_protocol"), hyphen_free("patient_id").alias("_t_pid"))
             .agg(F.min_by(F.struct("race", "ethnicity"), F.col("record_id")).alias("_first"),
                  F.min("randomized_date").alias("_t_rand_date")))
    return keyed.select("_t_protocol", "_t_pid", F.col("_first.race").alias("_t_race"),
                        F.col("_first.ethnicity").alias("_t_ethnicity"), "_t_rand_date",
                        F.col("_t_rand_date").isNotNull().alias("_trial_rand"))


def randomized_on(trial_date: str = "_t_rand_date", enrolled: str = "enrolled_date",
                  own: str = "randomized_date") -> Column:
    """Randomization date: the trial system's, else the enrolment date, else the referral system's."""
    return F.coalesce(F.col(trial_date), F.col(enrolled), F.col(own))


def harmonize_demographics(df: DataFrame, codes: str = "ethnicity_codes",
                           trial_race: str = "_t_race",
                           trial_ethnicity: str = "_t_ethnicity") -> DataFrame:
    """Add one race and one ethnicity per row.

    The trial system's values win (title-cased); otherwise they come from the
    coded multi-select answer, where more than one race besides the
    Hispanic/Latino answer means 'Two or more races'.
    """
    c = F.col(codes)
    rest = F.replace(c, F.lit("1- Hispanic/Latino;"), F.lit(""))
    single = F.replace(F.regexp_replace(rest, r"[0-9\s-]", ""), F.lit("Hispanic/Latino;"), F.lit(""))
    single = (F.when(single == "Caucasian/White", F.lit("White"))
              .when(single == "Prefernottosay", F.lit("Prefer not to say"))
              .otherwise(single))
    coded_race = F.when(rest.contains(";"), F.lit("Two or more races")).otherwise(single)
    race = F.when(F.col(trial_race).isNotNull(), title_case(trial_race)).otherwise(coded_race)
    eth = F.when(F.col(trial_ethnicity).isNotNull(), title_case(trial_ethnicity)).when(
        c.rlike(r"^1. Hispanic/Latino"), F.lit("Hispanic/Latino"))
    eth = (F.when(F.lower(eth) == "hispanic or latino", F.lit("Hispanic/Latino"))
           .when(eth.isNull(), F.lit("Not Hispanic Or Latino")).otherwise(eth))
    return df.withColumns({"race": race, "ethnicity": eth})


def normalized_gender(c: str | Column) -> Column:
    """Upper-cased, trimmed gender code; an empty code is NULL."""
    g = F.upper(strip_ws(c))
    return F.when(g != "", g)


def kept_referrals(enrolments: DataFrame, sites: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """The referrals that reports count, one row each, with their trimmed protocol and their site.

    Only the current version of a referral counts, only at a known site, and
    no test sites or test traffic. ``history`` (enrolment_id, has_history) is
    joined right after version selection, which already shuffled by that key.
    """
    rows = current_enrolments(enrolments).withColumn("protocol", strip_ws("study_id"))
    if history is not None:
        rows = (rows.join(history, "enrolment_id", "left")
                .withColumn("has_history", F.coalesce(F.col("has_history"), F.lit(False))))
    site_cols = sites.select("site_id", F.col("site_number"), F.col("name").alias("site_name"),
                             "country_code", F.col("country").alias("site_country"),
                             F.col("city").alias("site_city"), F.col("state").alias("site_state"),
                             F.col("zip").alias("site_zip"))
    return exclude_test_referrals(rows.join(site_cols, "site_id", "inner"))


def join_trial(rows: DataFrame, trial: DataFrame) -> DataFrame:
    """Left-join trial figures keyed by (_t_protocol, _t_pid) to referrals by protocol and hyphen-free screening id."""
    rows = rows.withColumn("_e_pid", spread_null_key(hyphen_free("screening_id"), F.col("enrolment_id")))
    return (rows.join(trial, (rows["protocol"] == trial["_t_protocol"]) & (rows["_e_pid"] == trial["_t_pid"]), "left")
            .drop("_t_protocol", "_t_pid", "_e_pid"))


def referral_rows(enrolments: DataFrame, status_log: DataFrame, trial_records: DataFrame,
                  sites: DataFrame, campaigns: DataFrame, trial: DataFrame | None = None,
                  history: DataFrame | None = None) -> DataFrame:
    """Current referrals with their site, channel, history and stage flags, test rows excluded.

    Joins run in an order that reuses partitioning: the change-log history is
    joined on enrolment_id right after version selection, which already
    shuffled by that key; the fixed site and campaign tables are small enough
    for Spark's size-checked broadcast; the trial lookup is a shuffle join on
    (protocol, patient id) with NULL screening ids spread over all partitions.
    ``trial`` replaces that lookup with a richer one keyed the same way (for
    example ``trial_attributes``), so a report needing more trial fields joins
    the trial records once. ``history`` are the ``history_keys`` of the change
    log where the caller has them.
    """
    history = (history_keys(status_log) if history is None else history).withColumn("has_history", F.lit(True))
    camp = campaigns.select("attribution_id", norm_channel("channel").alias("channel"),
                            F.col("vendor_name").alias("campaign_vendor"))
    rows = kept_referrals(enrolments, sites, history).join(camp, "attribution_id", "left")
    rows = join_trial(rows, randomized_trial_keys(trial_records) if trial is None else trial)
    rows = rows.withColumn("ref_date", F.to_date("ref_ts"))
    return stage_flags(rows)


def funnel_counts(rows: DataFrame, dims: Sequence[str], stages: Sequence[str] = STAGES,
                  entity: str = "participant_id", averages: Sequence[str] = ()) -> DataFrame:
    """Distinct entities per group overall (``referrals``) and per stage flag.

    NULL dimension values form their own groups; NULL entities are not counted.
    Each column in ``averages`` adds ``avg_<column>``: its mean over the
    group's counted rows (NULL values skipped), carried through both levels
    as a sum and a count so no group's rows meet in one place.
    """
    per_entity = (rows.where(F.col(entity).isNotNull())
                  .groupBy(*dims, entity)
                  .agg(*[F.bool_or(s).alias(s) for s in stages],
                       *[F.sum(a).alias(f"_sum_{a}") for a in averages],
                       *[F.count(a).alias(f"_n_{a}") for a in averages]))
    return per_entity.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("referrals"),
        *[F.count_if(F.col(s)).alias(s) for s in stages],
        *[(F.sum(f"_sum_{a}") / F.sum(f"_n_{a}")).alias(f"avg_{a}") for a in averages])


def with_age_band(rows: DataFrame, age: str = "age") -> DataFrame:
    return rows.withColumn("age_band", age_band(age))


def conversion_rates(counts: DataFrame, pairs: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Add stage-to-stage rates as named in ``pairs`` (name -> (numerator, denominator))."""
    from recruitlens.functions.columns import safe_div
    return counts.withColumns({k: safe_div(n, d) for k, (n, d) in pairs.items()})


__all__ = [
    "status_history", "referral_rows", "funnel_counts", "stage_flags", "exclude_test_referrals",
    "harmonize_demographics", "trial_demographics", "age_band", "week_label", "normalized_gender",
    "conversion_rates", "with_age_band", "current_enrolments", "hyphen_free", "spread_null_key",
    "trial_attributes", "randomized_on",
]
