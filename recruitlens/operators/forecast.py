"""Budget and media-plan forecasts over tables of scenarios and plans.

Each scenario or plan is a row (or a group of rows), so thousands of them
are evaluated in one job against one aggregated cost history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recruitlens.functions.columns import safe_div, strip_ws

# Cost adjustment per study complexity level.
COMPLEXITY_ADJUSTMENT = {"Lowest": -0.3, "Low": -0.2, "Mid": 0.0, "High": 0.25, "Highest": 1.0}
# Enrolment-pressure scale: a monthly rate per site at or below LOW adds
# nothing, and the adjustment grows linearly up to MAX_PRESSURE at HIGH.
PRESSURE_LOW, PRESSURE_HIGH, MAX_PRESSURE = 0.01, 10.0, 2.0
# Default conversion types of a media plan as (type, unit_cost, delay_days).
DEFAULT_CONVERSION_TYPES = ((1, 250, 0), (2, 1000, 14), (3, 5000, 30))
# Least common multiple of 28, 29, 30 and 31: scaling a month's spend by it
# over the month's length gives an exact integer amount per day.
DAY_SCALE = 377580
ALL = "All"


def _labelled(c: str) -> F.Column:
    return F.when(F.grouping(c) == 1, F.lit(ALL)).otherwise(F.col(c))


def history_by_filter(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pre-aggregate the cost history for every (therapy area, indication) filter.

    Returns (totals, country_means): Σ costs and Σ referrals per filter, and
    the mean country CPR per filter and country. 'All' stands for no filter,
    so each scenario finds its figures with one equi-join.
    """
    totals = history.cube("therapy_area", "indication").agg(
        _labelled("therapy_area").alias("f_area"), _labelled("indication").alias("f_indication"),
        F.sum("costs").alias("f_costs"), F.sum("referrals").alias("f_referrals"))
    means = (history.cube("therapy_area", "indication", "country")
             .agg(_labelled("therapy_area").alias("f_area"),
                  _labelled("indication").alias("f_indication"),
                  F.grouping("country").alias("_gc"),
                  F.avg("country_cpr").alias("mean_cpr"))
             .where(F.col("_gc") == 0).drop("_gc"))
    totals = totals.select("f_area", "f_indication", "f_costs", "f_referrals").where(
        F.col("f_area").isNotNull() & F.col("f_indication").isNotNull())
    means = means.select("f_area", "f_indication", "country", "mean_cpr").where(
        F.col("f_area").isNotNull() & F.col("f_indication").isNotNull())
    return totals, means


def scenario_sites(scenarios: DataFrame) -> DataFrame:
    """(scenario_id, country, sites) with the counts of a repeated country added."""
    return (scenarios.select("scenario_id", F.explode("sites").alias("s"))
            .groupBy("scenario_id", F.col("s.country").alias("country"))
            .agg(F.sum("s.sites").cast("long").alias("sites_c")))


def scenario_cpr(scenarios: DataFrame, totals: DataFrame) -> DataFrame:
    """Historical CPR adjusted for complexity and enrolment pressure, per scenario."""
    comp = F.create_map(*[x for k, v in COMPLEXITY_ADJUSTMENT.items() for x in (F.lit(k), F.lit(v))])
    total_sites = F.aggregate(F.col("sites"), F.lit(0).cast("long"),
                              lambda acc, s: acc + F.coalesce(s["sites"], F.lit(0)).cast("long"))
    s = scenarios.withColumns({
        "volume": F.col("patient_goal") * (F.col("contribution_pct") / F.lit(100.0)),
        "total_sites": F.coalesce(total_sites, F.lit(0).cast("long")),
        "complexity_adj": F.coalesce(F.try_element_at(comp, F.col("complexity")), F.lit(0.0)),
    })
    rate = F.when((F.col("total_sites") > 0) & (F.col("months") > 0),
                  F.col("volume") / (F.col("total_sites") * F.col("months"))).otherwise(F.lit(0.0))
    pressure = F.least(F.greatest((rate - F.lit(PRESSURE_LOW)) * F.lit(2.0) / F.lit(PRESSURE_HIGH - PRESSURE_LOW),
                                  F.lit(0.0)), F.lit(MAX_PRESSURE))
    joined = s.join(totals, (s["therapy_area"] == totals["f_area"]) & (s["indication"] == totals["f_indication"]), "left")
    base = F.coalesce(safe_div(F.col("f_costs"), F.col("f_referrals")), F.lit(0.0))
    return (joined.withColumns({"base_cpr": base, "pressure": pressure})
            .withColumn("cpr", F.col("base_cpr") * (F.lit(1.0) + F.col("complexity_adj")) * (F.lit(1.0) + F.col("pressure")))
            .drop("f_area", "f_indication", "f_costs", "f_referrals"))


def country_mix(scen: DataFrame, sites: DataFrame, means: DataFrame, baseline: str = "US") -> DataFrame:
    """Per scenario and listed country: cost modifier against the baseline country, share and patients.

    modifier = (mean country CPR - baseline's) / baseline's over the
    scenario's filtered history; 0 when the country or the baseline is
    missing or the baseline is 0.
    """
    keyed = scen.select("scenario_id", "therapy_area", "indication", "volume", "cpr", "total_sites")
    rows = keyed.where("total_sites > 0").join(sites, "scenario_id", "inner")
    m_c = means.select(F.col("f_area").alias("_a"), F.col("f_indication").alias("_i"),
                       F.col("country").alias("_c"), F.col("mean_cpr").alias("m_country"))
    m_b = means.where(F.col("country") == F.lit(baseline)).select(
        F.col("f_area").alias("_ba"), F.col("f_indication").alias("_bi"), F.col("mean_cpr").alias("m_base"))
    rows = rows.join(m_c, (rows["therapy_area"] == m_c["_a"]) & (rows["indication"] == m_c["_i"])
                     & (rows["country"] == m_c["_c"]), "left")
    rows = rows.join(m_b, (rows["therapy_area"] == m_b["_ba"]) & (rows["indication"] == m_b["_bi"]), "left")
    modifier = F.when(F.col("m_country").isNotNull() & F.col("m_base").isNotNull() & (F.col("m_base") != 0),
                      (F.col("m_country") - F.col("m_base")) / F.col("m_base")).otherwise(F.lit(0.0))
    return rows.withColumn("modifier", modifier).select(
        "scenario_id", "country", "modifier", "sites_c", "volume", "cpr", "total_sites",
        (F.col("volume") * F.col("sites_c") / F.col("total_sites")).alias("patients"),
        (F.col("cpr") * (F.lit(1.0) + F.col("modifier"))).alias("country_cpr"),
        (F.col("cpr") * (F.lit(1.0) + F.col("modifier")) * F.col("sites_c") / F.col("total_sites")).alias("weighted_cpr"))


def blended_cpr(scen: DataFrame, mix: DataFrame) -> DataFrame:
    """final_cpr per scenario: site-weighted country CPR, or the plain CPR without sites."""
    blend = mix.groupBy("scenario_id").agg(F.sum("weighted_cpr").alias("_blend"))
    return (scen.join(blend, "scenario_id", "left")
            .withColumn("final_cpr", F.when(F.col("total_sites") > 0, F.col("_blend")).otherwise(F.col("cpr")))
            .drop("_blend"))


def funnel_budget(scen: DataFrame) -> DataFrame:
    """Work back from the patient volume to stage counts, cost per patient and budget.

    Each figure is truncated, cost per patient before the budget; figures
    are NULL when a rate that they divide by is 0. All steps are in doubles
    and in the order written, so a budget can fall one below the exact one:
    224 x (70/100) x 5595 gives 877295.
    """
    f = F.col("fov_pct") / F.lit(100.0)
    c = F.col("consent_pct") / F.lit(100.0)
    p = F.lit(1.0) - F.col("screen_fail_pct") / F.lit(100.0)
    ok = (p != 0) & (f != 0) & (c != 0)
    vol = F.col("volume")
    cpp = F.when(ok, (F.col("final_cpr") / f / c / p).cast("long"))
    return scen.withColumns({
        "referrals": F.when(ok, (vol / f / c / p).cast("long")),
        "fovs": F.when((p != 0) & (c != 0), (vol / c / p).cast("long")),
        "consents": F.when(p != 0, (vol / p).cast("long")),
        "rands": vol.cast("long"),
        "cost_per_patient": cpp,
    }).withColumn("budget", (vol * F.col("cost_per_patient")).cast("long"))


def rate_grid(scen: DataFrame, fov: Sequence[float], consent: Sequence[float], screen_fail: Sequence[float]) -> DataFrame:
    """Each scenario under every combination of the rates, which replace its own; a repeated rate counts once."""
    def each(rates: Sequence[float]) -> F.Column:
        return F.explode(F.array(*[F.lit(float(r)) for r in dict.fromkeys(map(float, rates))]))

    own = scen.drop("fov_pct", "consent_pct", "screen_fail_pct")
    return (own.withColumn("fov_pct", each(fov)).withColumn("consent_pct", each(consent))
            .withColumn("screen_fail_pct", each(screen_fail)))


def country_summary(mix: DataFrame, scen: DataFrame) -> DataFrame:
    """Country rows of each scenario plus one 'Summary' row with total sites, volume and final CPR."""
    countries = mix.select("scenario_id", "country", "modifier", F.col("sites_c").alias("sites"),
                           "patients", "country_cpr")
    summary = scen.select("scenario_id", F.lit("Summary").alias("country"),
                          F.lit(None).cast("double").alias("modifier"),
                          F.col("total_sites").alias("sites"), F.col("volume").alias("patients"),
                          F.col("final_cpr").alias("country_cpr"))
    return countries.unionByName(summary)


# --- media plans ---------------------------------------------------------

MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")
SPEND_SUM = "decimal(28,2)"


def plan_lines(plans: DataFrame) -> DataFrame:
    """Plan lines with the first day of their month, and why a line cannot be used.

    Months read 'Aug 24', in any case and with outer white space. ``reason``
    is NULL for a usable line.
    """
    text = F.lower(strip_ws("month"))
    number = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.substring(text, 1, 3))
    year = F.lit(2000) + F.substring(text, 5, 2).try_cast("int")
    readable = text.rlike("^[a-z]{3} [0-9]{2}$") & (number > 0)
    first_day = F.when(readable, F.make_date(year, number.cast("int"), F.lit(1)))
    rows = plans.withColumn("month_start", first_day)
    reason = F.when(F.col("month_start").isNull(), "unreadable month").when(F.col("spend").isNull(), "no spend")
    return rows.withColumn("reason", reason)


def plan_pacing(lines: DataFrame, costs: DataFrame) -> DataFrame:
    """Planned against actual spend per protocol, channel and month, with running totals.

    ``lines`` come from ``plan_lines``. Months that only one side has show 0
    on the other. The running totals go over one row a month.
    """
    keys = ["protocol", "channel", "month"]
    planned = (lines.where(F.col("reason").isNull())
               .groupBy(strip_ws("protocol").alias("protocol"), "channel", F.col("month_start").alias("month"))
               .agg(F.sum("spend").cast(SPEND_SUM).alias("planned")))
    actual = (costs.where(F.col("value").isNotNull())
              .groupBy(strip_ws("protocol").alias("protocol"), "channel",
                       F.trunc("spend_date", "month").alias("month"))
              .agg(F.sum("value").cast(SPEND_SUM).alias("actual")))
    rows = planned.join(actual, keys, "full").na.fill(0, ["planned", "actual"])
    to_date = Window.partitionBy("protocol", "channel").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return rows.select(*keys, "planned", "actual", (F.col("actual") - F.col("planned")).cast(SPEND_SUM).alias("difference"),
                       safe_div("actual", "planned").alias("pace"),
                       *[F.sum(c).over(to_date).cast(SPEND_SUM).alias(f"{c}_to_date") for c in ("planned", "actual")])


def monthly_plans(costs: DataFrame) -> DataFrame:
    """Monthly spend per plan (trimmed protocol, channel); negative months count 0."""
    return (costs.where(F.col("value").isNotNull())
            .groupBy(strip_ws("protocol").alias("protocol"), F.col("channel"),
                     F.trunc("spend_date", "month").alias("month"))
            .agg(F.sum("value").alias("spend"))
            .withColumn("spend", F.greatest(F.col("spend"), F.lit(0).cast("decimal(28,2)"))))


def spread_spend(plans: DataFrame, plan_keys: Sequence[str]) -> DataFrame:
    """One row per plan day from the first to the last day of its spend months.

    ``plans`` holds (plan keys, month, spend). Days of months without a plan
    row get 0. ``scaled`` is the day's spend in units of one cent divided
    by DAY_SCALE, an exact integer.
    """
    days = F.dayofmonth(F.last_day("month"))
    monthly = plans.withColumns({
        "_days": days,
        "_cents_scaled": (F.col("spend") * F.lit(100)).cast("decimal(38,0)") * (F.lit(DAY_SCALE) / days).cast("decimal(38,0)"),
    })
    bounds = monthly.groupBy(*plan_keys).agg(F.min("month").alias("_first"), F.max(F.last_day("month")).alias("_last"))
    calendar = bounds.select(*plan_keys, "_first", "_last",
                             F.explode(F.sequence("_first", "_last")).alias("date"))
    day_rows = calendar.withColumn("month", F.trunc("date", "month"))
    out = day_rows.join(monthly.select(*plan_keys, "month", "spend", "_days", "_cents_scaled"),
                        [*plan_keys, "month"], "left")
    return out.select(*plan_keys, "date", "_last",
                      F.coalesce(F.col("spend").cast("double") / F.col("_days"), F.lit(0.0)).alias("daily_spend"),
                      F.coalesce(F.col("_cents_scaled"), F.lit(0).cast("decimal(38,0)")).alias("scaled"))


def lagged_whole_conversions(days: DataFrame, plan_keys: Sequence[str],
                             types: Sequence[tuple[int, int, int]] = DEFAULT_CONVERSION_TYPES,
                             extend: bool = False) -> DataFrame:
    """Whole conversions per day and type, each type's spend dated forward by its delay.

    conv_t on a day = floor(running total through the day) - floor(running
    total through the day before), in exact integer arithmetic, so a plan's
    conversions add up to the floor of its total. Days are dense per plan,
    so the delay is a row offset within the plan's ordered window.
    """
    if extend:
        max_delay = max(d for _, _, d in types) if types else 0
        extra = (days.groupBy(*plan_keys).agg(F.max("date").alias("_end"))
                 .select(*plan_keys, F.explode(F.sequence(F.date_add("_end", 1), F.date_add("_end", max_delay))).alias("date"))
                 .where(F.lit(max_delay) > 0)
                 .withColumns({"daily_spend": F.lit(0.0), "scaled": F.lit(0).cast("decimal(38,0)")}))
        days = days.select(*plan_keys, "date", "daily_spend", "scaled").unionByName(extra)
    w = Window.partitionBy(*plan_keys).orderBy("date")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = days
    for t, unit_cost, delay in types:
        divisor = int(unit_cost) * 100 * DAY_SCALE
        arriving = F.lag("scaled", int(delay), 0).over(w) if delay else F.col("scaled")
        out = out.withColumn(f"_arr_{t}", arriving)
        out = out.withColumn(f"_whole_{t}", F.expr(f"sum(_arr_{t})").over(running))
        out = out.withColumn(f"_whole_{t}", F.expr(f"_whole_{t} div {divisor}"))
        out = out.withColumn(f"conv_{t}", F.col(f"_whole_{t}") - F.lag(f"_whole_{t}", 1, 0).over(w))
    return out.select(*plan_keys, "date", "daily_spend", *[F.col(f"conv_{t}").cast("long") for t, _, _ in types])
