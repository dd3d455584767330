from recruitlens.operators.sites import tier_colour
from recruitlens.plans import costs, funnel
from recruitlens.sources.tables import Tables


def test_cost_per_consent_sums_channels(spark, tiny):
    got = {(r.protocol, r.country): (float(r.costs), r.consents, r.cost_per_consent)
           for r in costs.cost_per_consent(spark, tiny).collect()}
    hist = costs.cost_history(spark, tiny).toPandas()
    hist["costs"] = hist.costs.astype(float)
    want = hist.groupby(["protocol", "country"]).agg(costs=("costs", "sum"), consents=("consents", "sum"))
    assert len(got) == len(want)
    for (p, c), row in want.iterrows():
        g = got[(p, c)]
        assert abs(g[0] - row.costs) < 1e-6 and g[1] == row.consents
        assert (g[2] is None) == (row.consents == 0)


def test_site_tier_funnel_matches_brute_force(spark, tiny):
    got = {r.colour: (r.sites, r.referrals, r.randomized) for r in funnel.site_tier_funnel(spark, tiny).collect()}
    rows = funnel.funnel_rows(spark, tiny).select("site_id", "participant_id", "randomized").toPandas()
    colours = Tables(spark, tiny).sites.select("site_id", tier_colour().alias("colour")).toPandas()
    m = rows.merge(colours, on="site_id")
    want = {c: (g.site_id.nunique(), g.participant_id.nunique(), g[g.randomized].participant_id.nunique())
            for c, g in m.groupby("colour")}
    assert got == want
