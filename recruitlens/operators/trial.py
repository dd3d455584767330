"""What the trial systems say: outcomes of referred participants, and randomizations of whole studies."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recruitlens.functions.columns import safe_div, strip_ws
from recruitlens.operators.aggregates import distinct_counts
from recruitlens.operators.clean import override_by_prefix, union_study_counts
from recruitlens.operators.funnel import hyphen_free, join_trial

# Outcomes by the trial status that shows them.
OUTCOME_STATUSES = {"screening": "Screening", "screen_failed": "Screen Failed", "enrolled": "Enrolled",
                    "withdrawn": "Withdrawn"}
# Report protocol by the first characters of a screening id, where it differs from the study's own.
SCREENING_PREFIXES = {"AB0": "QX1-101", "BI1": "ZR2-102", "CP2": "KT3-103"}
OUTCOMES = ("in_trial", "screening", "screen_failed", "enrolled", "randomized", "withdrawn")


def trial_outcome_flags(trial_records: DataFrame) -> DataFrame:
    """Every outcome that any record of a participant shows, one row per (protocol, hyphen-free patient id)."""
    status = F.col("trial_status")
    shown = {"in_trial": status.isNotNull(),
             "randomized": (status == F.lit("Randomized")) | F.col("randomized_date").isNotNull(),
             **{name: status == F.lit(text) for name, text in OUTCOME_STATUSES.items()}}
    return (trial_records.where(F.col("patient_id").isNotNull())
            .groupBy(F.col("protocol").alias("_t_protocol"), hyphen_free("patient_id").alias("_t_pid"))
            .agg(*[F.bool_or(F.coalesce(c, F.lit(False))).alias(name) for name, c in shown.items()]))


def trial_outcomes(referrals: DataFrame, trial_records: DataFrame, campaigns: DataFrame,
                   prefixes: Mapping[str, str] = SCREENING_PREFIXES) -> DataFrame:
    """Distinct participants per reported protocol, campaign record type and outcome.

    A referral's trial records are found by its own protocol. It is reported
    under the protocol that its screening id names, where ``prefixes`` has
    one. A participant counts under every outcome that any record shows.
    """
    record_types = campaigns.select("attribution_id", "record_type")
    rows = join_trial(referrals, trial_outcome_flags(trial_records)).join(record_types, "attribution_id", "left")
    rows = override_by_prefix(rows, "screening_id", prefixes, "protocol")
    return distinct_counts(rows, ["protocol", "record_type"], "participant_id", {o: F.col(o) for o in OUTCOMES})


def counted_randomizations(records: DataFrame, subject: str, randomized: F.Column) -> DataFrame:
    """Randomized subjects per trimmed protocol; 0 for a protocol whose rows show none, no row for one without rows."""
    counts = F.count_if(F.col(subject).isNotNull() & F.coalesce(randomized, F.lit(False)))
    return records.groupBy(strip_ws("protocol").alias("protocol")).agg(counts.alias("study_rands"))


def study_randomizations(projects: DataFrame, funnel: DataFrame, trial_records: DataFrame,
                         irt_subjects: DataFrame) -> DataFrame:
    """Each project's randomizations from direct recruitment beside the study's, as two trial systems count them.

    Systems that agree give one row, systems that disagree one row each.
    Projects without referrals or without any count keep one row of NULLs.
    """
    dated = F.col("randomized_date").isNotNull()
    study = union_study_counts(
        counted_randomizations(trial_records, "patient_id", dated),
        counted_randomizations(irt_subjects, "subject_code", dated | (F.col("subject_status") == F.lit("Randomized"))))
    direct = funnel.groupBy("protocol").agg(F.sum("randomized").alias("dtp_rands"))
    counted = direct.join(study, "protocol")
    return (projects.select(strip_ws("protocol").alias("protocol")).distinct().join(counted, "protocol", "left")
            .select("protocol", "study_rands", "dtp_rands", safe_div("dtp_rands", "study_rands").alias("share")))
