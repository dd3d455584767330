-- Funnel counts of distinct participants grouped by protocol, age_band.
WITH ranked AS (
  SELECT e.*, row_number() OVER (PARTITION BY enrolment_id
           ORDER BY loaded_at DESC, status_ts DESC, status DESC NULLS LAST) AS rn
  FROM enrolments e
),
cur AS (SELECT * EXCLUDE (rn), regexp_replace(study_id, '^\s+|\s+$', '', 'g') AS protocol FROM ranked WHERE rn = 1),
hist AS (
  SELECT DISTINCT enrolment_id FROM status_log
  WHERE field = 'status' AND old_value IS NOT NULL
    AND old_value NOT IN ('Received', 'Contact Attempt in Progress', 'Unable to Reach',
                          'Referral Accepted', 'Contact Attempted')
),
trial AS (
  SELECT DISTINCT protocol, replace(patient_id, '-', '') AS pid FROM trial_records
  WHERE randomized_date IS NOT NULL AND patient_id IS NOT NULL
),
base AS (
  SELECT c.*, s.site_number, s.country_code,
         CASE WHEN cp.channel = 'FB' OR lower(cp.channel) = 'facebook' THEN 'Facebook' ELSE cp.channel END AS channel,
         h.enrolment_id IS NOT NULL AS has_history,
         CAST(c.ref_ts AS DATE) AS ref_date
  FROM cur c
  JOIN sites s ON c.site_id = s.site_id
  LEFT JOIN campaigns cp ON c.attribution_id = cp.attribution_id
  LEFT JOIN hist h ON h.enrolment_id = c.enrolment_id
  WHERE s.name IS NOT NULL AND lower(s.name) NOT LIKE '%test%'
    AND NOT coalesce(lower(c.utm_source) LIKE '%test%' OR lower(c.utm_source) LIKE '%uat%', false)
),
flagged AS (
  SELECT b.*,
         (b.visit_scheduled_date IS NOT NULL OR coalesce(b.visit_scheduled_ind = 1, false)) AS sched,
         (b.visit_date IS NOT NULL OR coalesce(b.visit_ind, false)) AS visit,
         (b.consent_date IS NOT NULL OR coalesce(lower(b.consent_code) = 'true', false)) AS cons,
         (b.randomized_date IS NOT NULL OR EXISTS (
            SELECT 1 FROM trial t WHERE t.protocol = b.protocol AND t.pid = replace(b.screening_id, '-', ''))) AS rnd,
         coalesce(b.status NOT IN ('Received', 'Pending Referral', 'Failed Referral', 'Excluded from Referring'), false) AS past_early,
         coalesce(b.status NOT IN ('Received', 'Pending Referral', 'Failed Referral', 'Excluded from Referring',
                                   'Contact Attempted', 'Unable to Reach'), false) AS reached,
         coalesce(b.status = 'Unable to Reach' AND b.has_history, false) AS unreached_hist
  FROM base b
),
x AS (SELECT *, CASE WHEN age IS NULL THEN NULL WHEN age < 18 THEN '< 18' WHEN age < 25 THEN '18 - 24' WHEN age < 35 THEN '25 - 34' WHEN age < 45 THEN '35 - 44' WHEN age < 55 THEN '45 - 54' WHEN age < 65 THEN '55 - 64' ELSE '65+' END AS age_band FROM flagged)
SELECT protocol, age_band, count(DISTINCT participant_id) AS referrals,
       count(DISTINCT CASE WHEN visit THEN participant_id END) AS fov,
       count(DISTINCT CASE WHEN cons THEN participant_id END) AS consented,
       count(DISTINCT CASE WHEN rnd THEN participant_id END) AS randomized
FROM x GROUP BY protocol, age_band
