import datetime as dt
import decimal

from recruitlens.operators import costs as co
from recruitlens.operators import forecast as fc


def test_months_active_counts_calendar_months(spark):
    df = spark.createDataFrame(
        [("P", "UK", "FB", dt.date(2024, 1, 31), "1", 1, 0, 0, 0), ("P", "GB", "FB", dt.date(2024, 2, 1), "2", 1, 0, 0, 0)],
        "protocol string, country_code string, channel string, ref_date date, site_number string, "
        "referrals long, fov long, consented long, randomized long")
    r = co.channel_activity(df).collect()
    assert len(r) == 1 and r[0].country == "GB" and r[0].months_active == 1 and r[0].sites == 2


def test_country_cpr_over_kept_rows(spark):
    df = spark.createDataFrame([("US", decimal.Decimal("100"), 10), ("US", decimal.Decimal("300"), 10)],
                               "country string, costs decimal(28,2), referrals long")
    assert {r.country_cpr for r in co.country_cpr(df).collect()} == {20.0}


def test_cost_per_referral_all_row_zero_when_no_referrals(spark):
    df = spark.createDataFrame([("FB", decimal.Decimal("5"), 0)], "channel string, costs decimal(28,2), referrals long")
    got = {r.channel: r.cpr for r in co.cost_per_referral(df).collect()}
    assert got == {"FB": None, "All": 0.0}


def test_funnel_budget_works_back_from_volume(spark):
    df = spark.createDataFrame([(1.0, 100.0, 4.0, 85.0, 50.0)],
                               "volume double, final_cpr double, fov_pct double, consent_pct double, screen_fail_pct double")
    r = fc.funnel_budget(df).collect()[0]
    assert (r.referrals, r.fovs, r.consents, r.rands) == (58, 2, 2, 1)
    assert r.cost_per_patient == 5882 and r.budget == 5882


def test_funnel_budget_null_when_everyone_fails_screening(spark):
    df = spark.createDataFrame([(3.0, 100.0, 4.0, 85.0, 100.0)],
                               "volume double, final_cpr double, fov_pct double, consent_pct double, screen_fail_pct double")
    r = fc.funnel_budget(df).collect()[0]
    assert r.referrals is None and r.cost_per_patient is None and r.budget is None and r.rands == 3


def _plan(spark, rows):
    return spark.createDataFrame(rows, "protocol string, channel string, month date, spend decimal(28,2)")


def test_media_plan_carry_and_delay(spark):
    plans = _plan(spark, [("P", "C", dt.date(2025, 1, 1), decimal.Decimal("3100")),
                          ("P", "C", dt.date(2025, 2, 1), decimal.Decimal("5600"))])
    days = fc.spread_spend(plans, ["protocol", "channel"])
    out = fc.lagged_whole_conversions(days, ["protocol", "channel"], [(2, 250, 14)])
    rows = out.collect()
    assert len(rows) == 59 and sum(r.conv_2 for r in rows) == 23
    assert abs(sum(r.daily_spend for r in rows) - 8700) < 1e-6
    ext = fc.lagged_whole_conversions(fc.spread_spend(plans, ["protocol", "channel"]), ["protocol", "channel"],
                                      [(2, 250, 14)], extend=True).collect()
    assert len(ext) == 73 and sum(r.conv_2 for r in ext) == 34


def test_whole_unit_carry_emits_on_crossing(spark):
    # 0.4 units a day for five days: 12.4 spend per day over a 31-day month, unit cost 31.
    plans = _plan(spark, [("P", "C", dt.date(2025, 1, 1), decimal.Decimal("384.40"))])
    days = fc.spread_spend(plans, ["protocol", "channel"])
    rows = sorted(fc.lagged_whole_conversions(days, ["protocol", "channel"], [(1, 31, 0)]).collect(), key=lambda r: r.date)
    assert [r.conv_1 for r in rows[:5]] == [0, 0, 1, 0, 1]
    assert sum(r.conv_1 for r in rows) == 12


def test_country_mix_modifier(spark):
    scen = spark.createDataFrame([(1, "A", "B", 1.0, 100.0, 4)],
                                 "scenario_id long, therapy_area string, indication string, volume double, cpr double, total_sites long")
    sites = spark.createDataFrame([(1, "US", 3), (1, "DE", 1)], "scenario_id long, country string, sites_c long")
    means = spark.createDataFrame([("A", "B", "US", 50.0), ("A", "B", "DE", 75.0)],
                                  "f_area string, f_indication string, country string, mean_cpr double")
    mix = fc.country_mix(scen, sites, means)
    blended = fc.blended_cpr(scen, mix).collect()[0]
    assert abs(blended.final_cpr - 112.5) < 1e-9
