-- over: referral_funnel
-- Profit and loss per active project that has funnel activity.
WITH p AS (
  SELECT * REPLACE (regexp_replace(protocol, '^\s+|\s+$', '', 'g') AS protocol) FROM projects
  WHERE active
),
sums AS (
  SELECT protocol, CAST(sum(referrals) AS BIGINT) AS referrals, CAST(sum(consented) AS BIGINT) AS consents,
         CAST(sum(randomized) AS BIGINT) AS rands
  FROM referral_funnel GROUP BY protocol
),
spend AS (
  SELECT regexp_replace(protocol, '^\s+|\s+$', '', 'g') AS protocol, CAST(sum(value) AS DOUBLE) AS costs
  FROM costs GROUP BY 1
),
r AS (
  SELECT p.*, s.referrals, s.consents, s.rands, c.costs, c.costs / nullif(p.markup, 0) AS client_cost
  FROM p JOIN sums s USING (protocol) LEFT JOIN spend c USING (protocol)
),
rev AS (
  SELECT *,
    costs / nullif(referrals, 0) AS cpr,
    CASE WHEN coalesce(performance, false) THEN coalesce(CASE WHEN target_referrals IS NULL THEN referrals * CAST(referral_price AS DOUBLE)
         ELSE least(referrals * CAST(referral_price AS DOUBLE), target_referrals * CAST(referral_price AS DOUBLE)) END, 0)
         ELSE 0 END AS referral_revenue,
    coalesce(CASE WHEN target_consents IS NULL THEN consents * CAST(consent_price AS DOUBLE)
         ELSE least(consents * CAST(consent_price AS DOUBLE), target_consents * CAST(consent_price AS DOUBLE)) END, 0) AS consent_revenue,
    coalesce(CASE WHEN target_rands IS NULL THEN rands * CAST(rand_price AS DOUBLE)
         ELSE least(rands * CAST(rand_price AS DOUBLE), target_rands * CAST(rand_price AS DOUBLE)) END, 0) AS rand_revenue,
    coalesce(CASE WHEN client_cost < CAST(fixed_fee AS DOUBLE) THEN client_cost ELSE CAST(fixed_fee AS DOUBLE) END, 0)
      AS fixed_fee_revenue,
    round(coalesce(CAST(external_budget AS DOUBLE), 0), 2) - coalesce(CAST(internal_budget AS DOUBLE), 0) AS media_profit
  FROM r
),
media AS (
  SELECT *, CASE WHEN coalesce(performance, false) THEN 0
                 WHEN coalesce(costs, 0) > media_profit THEN media_profit
                 ELSE coalesce(client_cost, 0) END AS media_revenue
  FROM rev
),
tot AS (
  SELECT *, referral_revenue + consent_revenue + rand_revenue + fixed_fee_revenue + media_revenue AS total_revenue
  FROM media
)
SELECT protocol, coalesce(costs, 0) AS costs, referrals, consents, rands, cpr, referral_revenue, consent_revenue, rand_revenue,
       fixed_fee_revenue, media_revenue, total_revenue, total_revenue - coalesce(costs, 0) AS net_profit,
       (total_revenue - coalesce(costs, 0)) / nullif(total_revenue, 0) AS margin
FROM tot
