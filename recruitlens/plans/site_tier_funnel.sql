-- Funnel counts per site tier colour over current non-test referrals, with the number of sites of
-- that colour that referred anyone and the randomization rate.
WITH ranked AS (
  SELECT e.*, row_number() OVER (PARTITION BY enrolment_id
           ORDER BY loaded_at DESC, status_ts DESC, status DESC NULLS LAST) AS rn
  FROM enrolments e
),
trial AS (
  SELECT DISTINCT protocol, replace(patient_id, '-', '') AS pid FROM trial_records
  WHERE randomized_date IS NOT NULL AND patient_id IS NOT NULL
),
rows AS (
  SELECT c.participant_id, c.site_id,
         CASE WHEN lower(s.potential_tier) = 'high' AND lower(s.enrolling_tier) = 'high' THEN 'green'
              WHEN lower(s.potential_tier) = 'high' AND lower(s.enrolling_tier) = 'low' THEN 'lightgreen'
              WHEN lower(s.potential_tier) = 'low' AND lower(s.enrolling_tier) = 'high' THEN 'orange'
              WHEN lower(s.potential_tier) = 'low' AND lower(s.enrolling_tier) = 'low' THEN 'red'
              ELSE 'blue' END AS colour,
         (c.visit_date IS NOT NULL OR coalesce(c.visit_ind, false)) AS fov,
         (c.consent_date IS NOT NULL OR coalesce(lower(c.consent_code) = 'true', false)) AS cons,
         (c.randomized_date IS NOT NULL OR EXISTS (
            SELECT 1 FROM trial t WHERE t.protocol = regexp_replace(c.study_id, '^\s+|\s+$', '', 'g')
              AND t.pid = replace(c.screening_id, '-', ''))) AS rnd
  FROM ranked c JOIN sites s ON s.site_id = c.site_id
  WHERE c.rn = 1 AND s.name IS NOT NULL AND lower(s.name) NOT LIKE '%test%'
    AND NOT coalesce(lower(c.utm_source) LIKE '%test%' OR lower(c.utm_source) LIKE '%uat%', false)
)
SELECT colour, count(DISTINCT site_id) AS sites, count(DISTINCT participant_id) AS referrals,
       count(DISTINCT CASE WHEN fov THEN participant_id END) AS fov,
       count(DISTINCT CASE WHEN cons THEN participant_id END) AS consented,
       count(DISTINCT CASE WHEN rnd THEN participant_id END) AS randomized,
       count(DISTINCT CASE WHEN rnd THEN participant_id END) / nullif(count(DISTINCT participant_id), 0) AS rand_rate
FROM rows GROUP BY colour
