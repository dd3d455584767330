"""Jobs on referred participants and their records: conversion, outlook, credit, reconciliation and dwell times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recruitlens.operators import funnel as fn
from recruitlens.operators import participants as pa
from recruitlens.operators import records as rc
from recruitlens.plans.funnel import funnel_rows
from recruitlens.sources.tables import Tables

DEFAULT_AS_OF = dt.date(2025, 1, 1)


def _with_trial_date(t: Tables) -> DataFrame:
    return fn.join_trial(fn.kept_referrals(t.enrolments, t.sites), fn.trial_attributes(t.trial_records))


def conversion_by_cohort(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, weeks: int = 26) -> DataFrame:
    """Compare referral months at equal age: the share that reached visit, consent and randomization within so many weeks."""
    stages = {"fov": F.col("visit_date"), "consent": F.col("consent_date"), "rand": fn.randomized_on()}
    people = pa.first_dates(_with_trial_date(Tables(spark, root)), as_of, stages)
    return pa.cohort_conversion(people, list(stages), as_of, weeks)


def randomization_outlook(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, horizon: int = 180) -> DataFrame:
    """Randomizations that each active project can still expect from referrals it already has, against its target."""
    t = Tables(spark, root)
    people = pa.first_dates(_with_trial_date(t), as_of, {"rand": fn.randomized_on()})
    return pa.randomization_outlook(people, t.projects, as_of, horizon)


def touch_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Cost of a randomization per channel, with credit to a participant's first referral, the last, or all equally."""
    return pa.touch_credit(funnel_rows(spark, root), Tables(spark, root).costs)


def referral_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Every landed referral record accounted for, to explain differences from the CRM's totals."""
    t = Tables(spark, root)
    return rc.record_fates(t.enrolments, t.sites)


def status_dwell(spark: SparkSession, root: str, as_of=dt.datetime(2025, 6, 1)) -> DataFrame:
    """Where referrals get stuck: days in each status per protocol, and how many are waiting there now."""
    t = Tables(spark, root)
    return rc.status_dwell(rc.status_stays(t.enrolments, t.status_log, as_of))
