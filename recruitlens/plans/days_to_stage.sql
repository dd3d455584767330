-- Exact distribution of days from referral to each stage per protocol.
WITH ranked AS (
  SELECT e.*, row_number() OVER (PARTITION BY enrolment_id
           ORDER BY loaded_at DESC, status_ts DESC, status DESC NULLS LAST) AS rn
  FROM enrolments e
),
cur AS (SELECT * EXCLUDE (rn), regexp_replace(study_id, '^\s+|\s+$', '', 'g') AS protocol FROM ranked WHERE rn = 1),
d AS (
  SELECT protocol, 'fov' AS stage, visit_date - CAST(ref_ts AS DATE) AS days FROM cur WHERE visit_date IS NOT NULL
  UNION ALL SELECT protocol, 'consent', consent_date - CAST(ref_ts AS DATE) FROM cur WHERE consent_date IS NOT NULL
  UNION ALL SELECT protocol, 'rand', randomized_date - CAST(ref_ts AS DATE) FROM cur WHERE randomized_date IS NOT NULL
),
c AS (SELECT protocol, stage, days, count(*) OVER (PARTITION BY protocol, stage ORDER BY days RANGE UNBOUNDED PRECEDING) AS cum,
             count(*) OVER (PARTITION BY protocol, stage) AS n FROM d)
SELECT protocol, stage, max(n) AS n, avg(days) AS mean_days,
       CAST(min(CASE WHEN 2 * cum >= n THEN days END) AS INTEGER) AS median_days,
       CAST(min(CASE WHEN 10 * cum >= 9 * n THEN days END) AS INTEGER) AS p90_days
FROM c GROUP BY protocol, stage
