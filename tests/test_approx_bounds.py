"""The approximate traffic and consent jobs stay within their stated error bounds.

Exact figures come from DuckDB over the same sf0.01 tables.
"""

from recruitlens.plans import referrals, traffic
from oracle import duck

SOURCE = ("CASE WHEN s IS NULL OR s = '(direct)' THEN 'direct' WHEN s IN ('fb', 'instagram') THEN 'facebook' "
          "ELSE s END")


def test_daily_users_estimates_within_bounds(spark, small):
    got = {(r.property_id, r.date): (r.users, r.sessions, r.events)
           for r in traffic.approx_daily_users(spark, small).collect()}
    exact = duck(small).execute(
        "SELECT property_id, CAST(ts AS DATE), count(DISTINCT user_id), count(DISTINCT session_id), "
        "count(DISTINCT event_id) FROM web_events GROUP BY 1, 2").fetchall()
    assert set(got) == {(p, d) for p, d, *_ in exact}
    errors = []
    for p, d, users, sessions, events in exact:
        est_users, est_sessions, est_events = got[(p, d)]
        assert est_events == events
        for est, true in ((est_users, users), (est_sessions, sessions)):
            err = abs(est - true) / true
            assert err <= 0.10
            if true < 1000:
                assert err <= 0.02
            errors.append(err)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_top_sources_never_undercount_and_list_every_clear_leader(spark, small):
    k = 10
    got = {}
    for r in traffic.approx_top_sources(spark, small, k).collect():
        got.setdefault(r.property_id, []).append((r.rank, r.source, r.events))
    con = duck(small)
    exact = con.execute(
        f"SELECT property_id, {SOURCE} AS source, count(DISTINCT event_id) FROM "
        "(SELECT *, lower(regexp_replace(source, '^\\s+|\\s+$', '', 'g')) AS s FROM web_events) GROUP BY 1, 2"
    ).fetchall()
    totals = dict(con.execute("SELECT property_id, count(DISTINCT event_id) FROM web_events GROUP BY 1").fetchall())
    true = {}
    for p, s, n in exact:
        true.setdefault(p, {})[s] = n
    assert set(got) == set(true)
    for p, rows in got.items():
        rows.sort()
        assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
        assert len(rows) == min(k, len(true[p]))
        bound = 0.001 * totals[p]
        for _, source, est in rows:
            assert true[p][source] <= est <= true[p][source] + bound
        kth = sorted(true[p].values(), reverse=True)[len(rows) - 1]
        listed = {r[1] for r in rows}
        assert all(s in listed for s, n in true[p].items() if n > kth + bound)
        ordered = sorted(rows, key=lambda r: (-r[2], r[1]))
        assert [r[1] for r in ordered] == [r[1] for r in rows]


def test_consent_quartiles_within_one_percent_rank(spark, small):
    got = {(r.protocol, r.channel): r for r in referrals.approx_days_to_consent(spark, small).collect()}
    exact = duck(small).execute("""
        WITH ranked AS (
          SELECT e.*, row_number() OVER (PARTITION BY enrolment_id
                   ORDER BY loaded_at DESC, status_ts DESC, status DESC NULLS LAST) AS rn
          FROM enrolments e)
        SELECT regexp_replace(r.study_id, '^\\s+|\\s+$', '', 'g'), c.channel,
               list(datediff('day', CAST(r.ref_ts AS DATE), r.consent_date))
        FROM ranked r LEFT JOIN campaigns c ON c.attribution_id = r.attribution_id
        WHERE r.rn = 1 AND r.consent_date IS NOT NULL AND r.ref_ts IS NOT NULL
        GROUP BY 1, 2""").fetchall()
    assert set(got) == {(p, c) for p, c, _ in exact}
    for p, c, days in exact:
        row = got[(p, c)]
        n = len(days)
        assert row.n == n
        for q, value in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            below = sum(d < value for d in days)
            at_most = sum(d <= value for d in days)
            assert at_most > 0 and below <= q * n + 0.01 * n and at_most >= q * n - 0.01 * n, (p, c, q, value)
