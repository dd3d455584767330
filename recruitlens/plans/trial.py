"""Trial-system jobs: outcomes of referred participants and randomizations of whole studies."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from recruitlens.operators import trial as tl
from recruitlens.operators.funnel import kept_referrals
from recruitlens.plans.funnel import referral_funnel
from recruitlens.sources.tables import Tables


def trial_outcomes(spark: SparkSession, root: str,
                   prefixes: Mapping[str, str] = tl.SCREENING_PREFIXES) -> DataFrame:
    """What became of referred participants in the trial system, per screened protocol and campaign record type."""
    t = Tables(spark, root)
    found = tl.trial_outcomes(kept_referrals(t.enrolments, t.sites), t.trial_records, t.campaigns, prefixes)
    return found.select("protocol", "record_type", "referrals", *tl.OUTCOMES)


def study_randomizations(spark: SparkSession, root: str) -> DataFrame:
    """Direct-to-patient randomizations per project beside those of the whole study in both trial systems."""
    t = Tables(spark, root)
    return tl.study_randomizations(t.projects, referral_funnel(spark, root), t.trial_records, t.irt_subjects)
