-- over: referral_funnel
-- Pacing per project as of 2025-01-01 for projects active or referring since 2024-01-01, with cost
-- shares and the cost-weighted FOV-rate attainment (rounding half to even at 4 places).
WITH p AS (
  SELECT * REPLACE (regexp_replace(protocol, '^\s+|\s+$', '', 'g') AS protocol) FROM projects
),
sums AS (
  SELECT protocol, min(ref_date) AS start_date, CAST(sum(referrals) AS BIGINT) AS referrals,
         CAST(sum(fov) AS BIGINT) AS fovs, CAST(sum(consented) AS BIGINT) AS consents,
         CAST(sum(randomized) AS BIGINT) AS rands,
         bool_or(ref_date >= DATE '2024-01-01') AS recent
  FROM referral_funnel GROUP BY protocol
),
spend AS (
  SELECT regexp_replace(protocol, '^\s+|\s+$', '', 'g') AS protocol, CAST(sum(value) AS DECIMAL(28, 2)) AS cost
  FROM costs GROUP BY 1
),
rows AS (
  SELECT p.*, s.start_date, s.referrals, s.fovs, s.consents, s.rands, c.cost,
         DATE '2025-01-01' - s.start_date AS days,
         round_even(target_fovs / nullif(target_referrals, 0) * 10000, 0) / 10000 AS target_fov_rate,
         round_even(s.fovs / nullif(s.referrals, 0) * 10000, 0) / 10000 AS actual_fov_rate
  FROM p LEFT JOIN sums s USING (protocol) LEFT JOIN spend c USING (protocol)
  WHERE coalesce(p.active, false) OR coalesce(s.recent, false)
),
flags AS (
  SELECT *,
         coalesce(referrals >= 0.9 * ((days - 0) / 7.0 / duration_weeks * target_referrals), false) AS on_track_referrals,
         coalesce(fovs >= 0.9 * ((days - 14) / 7.0 / duration_weeks * target_fovs), false) AS on_track_fovs,
         coalesce(consents >= 0.9 * ((days - 30) / 7.0 / duration_weeks * target_consents), false) AS on_track_consents,
         coalesce(rands >= 0.9 * ((days - 60) / 7.0 / duration_weeks * target_rands), false) AS on_track_rands,
         round_even(CAST(cost AS DOUBLE) / nullif(CAST(sum(cost) OVER () AS DOUBLE), 0) * 10000, 0) / 10000 AS share,
         CASE WHEN actual_fov_rate / nullif(target_fov_rate, 0) IS NOT NULL
              THEN least(round_even(actual_fov_rate / nullif(target_fov_rate, 0) * 10000, 0) / 10000, 1.0) END AS pct
  FROM rows
)
SELECT protocol, start_date, cost, referrals, fovs, consents, rands, target_fov_rate, actual_fov_rate,
       on_track_referrals, on_track_fovs, on_track_consents, on_track_rands, share,
       sum(pct * share) OVER () AS attainment
FROM flags
