-- over: cost_history
-- Spend over referrals and over consents per protocol and country.
SELECT protocol, country, CAST(sum(costs) AS DECIMAL(28, 2)) AS costs,
       CAST(sum(referrals) AS BIGINT) AS referrals, CAST(sum(consents) AS BIGINT) AS consents,
       CAST(sum(costs) AS DOUBLE) / nullif(sum(referrals), 0) AS cost_per_referral,
       CAST(sum(costs) AS DOUBLE) / nullif(sum(consents), 0) AS cost_per_consent
FROM cost_history GROUP BY protocol, country
