-- over: harmonized_demographics
-- The wide funnel report over current non-test referrals: distinct participants per stage and per
-- current status for every combination of referral, site, campaign and demographic attributes, and
-- the mean days unprocessed over the counted rows.
WITH ranked AS (
  SELECT e.*, row_number() OVER (PARTITION BY enrolment_id
           ORDER BY loaded_at DESC, status_ts DESC, status DESC NULLS LAST) AS rn
  FROM enrolments e
),
cur AS (SELECT * FROM ranked WHERE rn = 1),
hist AS (
  SELECT DISTINCT enrolment_id FROM status_log
  WHERE field = 'status' AND old_value IS NOT NULL
    AND old_value NOT IN ('Received', 'Contact Attempt in Progress', 'Unable to Reach',
                          'Referral Accepted', 'Contact Attempted')
),
trial AS (
  SELECT protocol, replace(patient_id, '-', '') AS pid, min(randomized_date) AS rand_date,
         bool_or(randomized_date IS NOT NULL) AS any_rand
  FROM trial_records WHERE patient_id IS NOT NULL GROUP BY 1, 2
),
base AS (
  SELECT c.*, regexp_replace(c.study_id, '^\s+|\s+$', '', 'g') AS protocol_t,
         s.site_number, s.country_code, s.name AS site_name, s.country AS site_country, s.city AS site_city,
         s.state AS site_state, s.zip AS site_zip, cp.vendor_name AS vendor,
         CASE WHEN cp.channel = 'FB' OR lower(cp.channel) = 'facebook' THEN 'Facebook'
              ELSE cp.channel END AS channel_n,
         h.enrolment_id IS NOT NULL AS has_history, d.race, d.ethnicity
  FROM cur c
  JOIN sites s ON c.site_id = s.site_id
  LEFT JOIN campaigns cp ON c.attribution_id = cp.attribution_id
  LEFT JOIN hist h ON h.enrolment_id = c.enrolment_id
  LEFT JOIN harmonized_demographics d ON d.enrolment_id = c.enrolment_id
  WHERE s.name IS NOT NULL AND lower(s.name) NOT LIKE '%test%'
    AND NOT coalesce(lower(c.utm_source) LIKE '%test%' OR lower(c.utm_source) LIKE '%uat%', false)
),
flagged AS (
  SELECT b.protocol_t AS protocol, CAST(b.ref_ts AS DATE) AS ref_date,
         CAST(CAST(b.ref_ts AS DATE) + (8 - dayofweek(CAST(b.ref_ts AS DATE))) * INTERVAL 1 DAY AS DATE) AS week_label,
         b.utm_source, b.utm_medium, b.visit_scheduled_date, b.visit_date, b.consent_date,
         coalesce(t.rand_date, b.enrolled_date, b.randomized_date) AS randomized_on,
         nullif(upper(regexp_replace(b.gender_code, '^\s+|\s+$', '', 'g')), '') AS gender,
         CASE WHEN b.age < 18 THEN '< 18' WHEN b.age < 25 THEN '18 - 24' WHEN b.age < 35 THEN '25 - 34'
              WHEN b.age < 45 THEN '35 - 44' WHEN b.age < 55 THEN '45 - 54' WHEN b.age < 65 THEN '55 - 64'
              WHEN b.age >= 65 THEN '65+' END AS age_band,
         b.site_name, b.site_number, b.site_country, b.country_code, b.site_city, b.site_state, b.site_zip,
         b.channel_n AS channel, b.vendor, b.race, b.ethnicity, b.participant_id, b.status, b.days_unprocessed,
         (b.visit_scheduled_date IS NOT NULL OR coalesce(b.visit_scheduled_ind = 1, false)) AS sched,
         (b.visit_date IS NOT NULL OR coalesce(b.visit_ind, false)) AS visit,
         (b.consent_date IS NOT NULL OR coalesce(lower(b.consent_code) = 'true', false)) AS cons,
         (b.randomized_date IS NOT NULL OR coalesce(t.any_rand, false)) AS rnd,
         coalesce(b.status NOT IN ('Received', 'Pending Referral', 'Failed Referral',
                                   'Excluded from Referring'), false) AS past_early,
         coalesce(b.status NOT IN ('Received', 'Pending Referral', 'Failed Referral',
                                   'Excluded from Referring', 'Contact Attempted',
                                   'Unable to Reach'), false) AS reached,
         coalesce(b.status = 'Unable to Reach' AND b.has_history, false) AS unreached_hist
  FROM base b
  LEFT JOIN trial t ON t.protocol = b.protocol_t AND t.pid = replace(b.screening_id, '-', '')
  WHERE b.participant_id IS NOT NULL
)
SELECT protocol, ref_date, week_label, utm_source, utm_medium, visit_scheduled_date, visit_date, consent_date,
       randomized_on, gender, age_band, site_name, site_number, site_country, country_code, site_city,
       site_state, site_zip, channel, vendor, race, ethnicity,
       count(DISTINCT participant_id) AS referrals,
       count(DISTINCT CASE WHEN sched OR visit OR cons OR rnd OR past_early THEN participant_id END) AS contact_attempted,
       count(DISTINCT CASE WHEN sched OR cons OR rnd OR reached OR unreached_hist THEN participant_id END) AS contact_successful,
       count(DISTINCT CASE WHEN sched THEN participant_id END) AS fov_scheduled,
       count(DISTINCT CASE WHEN visit THEN participant_id END) AS fov,
       count(DISTINCT CASE WHEN cons THEN participant_id END) AS consented,
       count(DISTINCT CASE WHEN rnd THEN participant_id END) AS randomized,
       count(DISTINCT CASE WHEN status = 'Screen Failed' THEN participant_id END) AS screen_failed,
       count(DISTINCT CASE WHEN status = 'Pre-review Failed' THEN participant_id END) AS pre_review_failed,
       count(DISTINCT CASE WHEN status = 'Contacted - Not Suitable' THEN participant_id END) AS not_suitable,
       count(DISTINCT CASE WHEN status = 'Unable to Reach' THEN participant_id END) AS unable_to_reach,
       count(DISTINCT CASE WHEN status = 'Enrolled' THEN participant_id END) AS enrolled,
       count(DISTINCT CASE WHEN status = 'Completed' THEN participant_id END) AS completed,
       count(DISTINCT CASE WHEN status = 'Dropped' THEN participant_id END) AS dropped,
       avg(days_unprocessed) AS avg_days_unprocessed
FROM flagged
GROUP BY ALL
