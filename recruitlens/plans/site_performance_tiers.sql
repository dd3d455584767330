-- Sites ranked within protocol by randomization rate, under-performers flagged.
WITH ranked AS (
  SELECT e.*, row_number() OVER (PARTITION BY enrolment_id
           ORDER BY loaded_at DESC, status_ts DESC, status DESC NULLS LAST) AS rn
  FROM enrolments e
),
cur AS (SELECT * EXCLUDE (rn), regexp_replace(study_id, '^\s+|\s+$', '', 'g') AS protocol FROM ranked WHERE rn = 1),
c AS (SELECT protocol, site_id, count(DISTINCT participant_id) AS referrals,
             count(DISTINCT CASE WHEN randomized_date IS NOT NULL THEN participant_id END) AS randomized
      FROM cur WHERE site_id IN (SELECT site_id FROM sites) GROUP BY ALL),
k AS (SELECT *, randomized / referrals::DOUBLE AS rate FROM c WHERE referrals >= 10)
SELECT protocol, site_id, referrals, randomized, rate,
       CAST(row_number() OVER (PARTITION BY protocol ORDER BY rate DESC, referrals DESC, site_id) AS INTEGER) AS rank,
       coalesce(rate < 0.5 * (sum(randomized) OVER (PARTITION BY protocol) / sum(referrals) OVER (PARTITION BY protocol)::DOUBLE), false) AS under
FROM k
