"""Referred participants over time: cohort conversion, expected randomizations and credit per channel.

All operators start from the referrals that reports count (``funnel.kept_referrals``) and first
reduce them to one row per protocol and participant.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recruitlens.functions.columns import safe_div, strip_ws

SPEND_SUM = "decimal(28,2)"
WHO = ("protocol", "participant_id")


def first_dates(referrals: DataFrame, as_of, stages: Mapping[str, Column]) -> DataFrame:
    """Per protocol and participant: the day of the first referral up to ``as_of``, and the earliest date of each stage.

    Stage dates may come from any of the participant's referrals there; dates after ``as_of`` don't count.
    """
    until = F.lit(as_of).cast("date")
    dated = referrals.withColumn("referred", F.to_date("ref_ts")).where(F.col("referred") <= until)
    return dated.groupBy(*WHO).agg(F.min("referred").alias("referred"),
                                   *[F.min(F.when(c <= until, c)).alias(s) for s, c in stages.items()])


def cohort_conversion(participants: DataFrame, stages: list[str], as_of, weeks: int) -> DataFrame:
    """Share of each referral month's participants that reached a stage within 1 to ``weeks`` weeks.

    Participants are counted once by the week in which they got there; the
    shares then add up over one row per week. A month shows only weeks that
    all of its participants have completed by ``as_of``.
    """
    month = F.trunc("referred", "month")
    weeks_to = {s: F.when(F.col(s).isNotNull(), F.greatest(F.lit(1), F.ceil(F.datediff(s, "referred") / 7))) for s in stages}
    reached = F.array(*[F.struct(F.lit(s).alias("stage"), w.cast("int").alias("week")) for s, w in weeks_to.items()])
    counts = (participants.select("protocol", month.alias("month"), F.inline(reached))
              .groupBy("protocol", "month", "stage", "week").agg(F.count(F.lit(1)).alias("n")))
    complete = F.floor(F.datediff(F.lit(as_of).cast("date"), F.last_day("month")) / 7)
    cohorts = counts.groupBy("protocol", "month", "stage").agg(F.sum("n").alias("participants"))
    grid = cohorts.withColumn("week", F.explode(F.sequence(F.lit(1), F.lit(weeks)))).where(F.col("week") <= complete)
    # NULL weeks (stage never reached) match no row of the grid.
    joined = grid.join(counts, ["protocol", "month", "stage", "week"], "left")
    so_far = Window.partitionBy("protocol", "month", "stage").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    return (joined.withColumn("reached", F.coalesce(F.sum("n").over(so_far), F.lit(0)))
            .select("protocol", "month", "stage", "week", "participants", "reached",
                    safe_div("reached", "participants").alias("share")))


def randomization_outlook(participants: DataFrame, projects: DataFrame, as_of, horizon: int) -> DataFrame:
    """Randomizations that each active project has and can expect from participants it already has.

    ``participants`` has referred and rand (dates). Those referred at least
    ``horizon`` days ago show how many are still randomized after so many
    days without it. An open participant has that chance at its own age. The
    chances depend on whole days only, so they are worked out on one row per
    protocol and day.
    """
    age = F.datediff(F.lit(as_of).cast("date"), F.col("referred"))
    wait = F.greatest(F.datediff("rand", "referred"), F.lit(0))
    people = participants.select("protocol", age.alias("age"), F.when(F.col("rand").isNotNull(), wait).alias("wait"))
    days = people.groupBy("protocol", "age", "wait").agg(F.count(F.lit(1)).alias("n"))
    mature = days.where(F.col("age") >= horizon)
    is_open = F.col("wait").isNull() & (F.col("age") < horizon)
    rands = days.groupBy("protocol").agg(F.coalesce(F.sum(F.when(F.col("wait").isNotNull(), F.col("n"))), F.lit(0)).alias("rands"),
                                         F.coalesce(F.sum(F.when(is_open, F.col("n"))), F.lit(0)).alias("open_participants"))
    # Of the mature participants, how many were randomized by each age that open ones have.
    ages = days.where(is_open).select("protocol", "age", F.col("n").alias("open"))
    done = mature.where(F.col("wait") <= horizon).groupBy("protocol", F.col("wait").alias("age")).agg(F.sum("n").alias("done"))
    sizes = mature.groupBy("protocol").agg(
        F.sum("n").alias("all"), F.coalesce(F.sum(F.when(F.col("wait") <= horizon, F.col("n"))), F.lit(0)).alias("in_time"))
    so_far = Window.partitionBy("protocol").orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    by_age = (ages.join(done, ["protocol", "age"], "full")
              .withColumn("before", F.coalesce(F.sum("done").over(so_far), F.lit(0))).where(F.col("open").isNotNull())
              .join(sizes, "protocol", "left"))
    chance = F.coalesce(safe_div(F.col("in_time") - F.col("before"), F.col("all") - F.col("before")), F.lit(0.0))
    expected = by_age.groupBy("protocol").agg(F.sum(F.col("open") * chance).alias("expected"))
    active = projects.where(F.col("active")).select(strip_ws("protocol").alias("protocol"), "target_rands")
    rows = active.join(rands, "protocol", "left").join(expected, "protocol", "left").na.fill(
        0, ["rands", "open_participants", "expected"])
    projected = F.col("rands") + F.col("expected")
    return rows.select("protocol", "rands", "open_participants", "expected", projected.alias("projected"), "target_rands",
                       safe_div(projected, "target_rands").alias("reach"))


def touch_credit(touches: DataFrame, costs: DataFrame) -> DataFrame:
    """Randomizations per channel by first, last and even credit, with the channel's spend.

    ``touches`` has protocol, participant_id, channel, ref_ts, enrolment_id
    and randomized. Each randomized participant is worth 1 in a protocol.
    Touches are counted per participant and channel first, so the comparison
    of a participant's channels sees one row for each.
    """
    at = F.struct("ref_ts", "enrolment_id")
    by_channel = touches.groupBy(*WHO, "channel").agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("n"), F.bool_or("randomized").alias("won"))
    person = Window.partitionBy(*WHO)
    won = F.max("won").over(person).cast("int")
    shares = by_channel.select(
        "protocol", "channel",
        (won * (F.col("first") == F.min("first").over(person)).cast("int")).alias("first_touch"),
        (won * (F.col("last") == F.max("last").over(person)).cast("int")).alias("last_touch"),
        (won * F.col("n") / F.sum("n").over(person)).alias("even_touch"))
    credit = shares.groupBy("protocol", "channel").agg(
        F.count(F.lit(1)).alias("participants"), *[F.sum(c).alias(c) for c in ("first_touch", "last_touch", "even_touch")])
    spend = (costs.where(F.col("value").isNotNull()).groupBy(strip_ws("protocol").alias("protocol"), "channel")
             .agg(F.sum("value").cast(SPEND_SUM).alias("spend")))
    # A NULL channel matches no costs, so it keeps a row of its own without spend.
    rows = credit.join(spend, ["protocol", "channel"], "full").na.fill(
        0, ["participants", "first_touch", "last_touch", "even_touch", "spend"])
    return rows.select("protocol", "channel", "participants", "first_touch", "last_touch", "even_touch", "spend",
                       *[safe_div("spend", f"{c}_touch").alias(f"cost_{c}") for c in ("first", "last", "even")])
