-- over: cost_history
-- Cost per referral per channel over the whole cost history, plus an 'All' row (no filters).
SELECT channel, CAST(sum(costs) AS DECIMAL(28, 2)) AS costs, CAST(sum(referrals) AS BIGINT) AS referrals,
       CAST(sum(costs) AS DOUBLE) / nullif(sum(referrals), 0) AS cpr
FROM cost_history GROUP BY channel
UNION ALL
SELECT 'All', CAST(coalesce(sum(costs), 0) AS DECIMAL(28, 2)), CAST(coalesce(sum(referrals), 0) AS BIGINT),
       coalesce(CAST(sum(costs) AS DOUBLE) / nullif(sum(referrals), 0), 0)
FROM cost_history
