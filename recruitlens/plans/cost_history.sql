-- Costed recruitment activity per protocol, country and channel with the country's cost per referral.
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
funnel AS (
  SELECT protocol, ref_date, channel, site_number, country_code, count(DISTINCT participant_id) AS referrals,
       count(DISTINCT CASE WHEN sched OR visit OR cons OR rnd OR past_early THEN participant_id END) AS contact_attempted,
       count(DISTINCT CASE WHEN sched OR cons OR rnd OR reached OR unreached_hist THEN participant_id END) AS contact_successful,
       count(DISTINCT CASE WHEN sched THEN participant_id END) AS fov_scheduled,
       count(DISTINCT CASE WHEN visit THEN participant_id END) AS fov,
       count(DISTINCT CASE WHEN cons THEN participant_id END) AS consented,
       count(DISTINCT CASE WHEN rnd THEN participant_id END) AS randomized
  FROM flagged GROUP BY ALL
),
activity AS (
  SELECT protocol, CASE WHEN country_code = 'UK' THEN 'GB' ELSE country_code END AS country, channel,
         min(ref_date) AS first_ref_date, max(ref_date) AS last_ref_date,
         count(DISTINCT site_number) AS sites, sum(referrals) AS referrals, sum(fov) AS fovs,
         sum(consented) AS consents, sum(randomized) AS rands
  FROM funnel GROUP BY ALL
),
spend AS (
  SELECT regexp_replace(protocol, '^\s+|\s+$', '', 'g') AS protocol, channel,
         CASE WHEN country = 'UK' THEN 'GB' ELSE country END AS country, sum(value) AS costs
  FROM costs GROUP BY ALL
),
studies AS (
  SELECT regexp_replace(protocol, '^\s+|\s+$', '', 'g') AS protocol,
         arg_min(therapy_area, protocol) AS therapy_area, arg_min(phase, protocol) AS phase,
         arg_min(indication, protocol) AS indication
  FROM projects GROUP BY 1
),
joined AS (
  SELECT a.*, s.costs, st.therapy_area, st.phase, st.indication
  FROM activity a JOIN spend s USING (protocol, channel, country)
  LEFT JOIN studies st USING (protocol)
  WHERE s.costs IS NOT NULL
)
SELECT protocol, country, channel, first_ref_date, last_ref_date,
       CAST(12 * (year(last_ref_date) - year(first_ref_date)) + month(last_ref_date) - month(first_ref_date) AS INTEGER) AS months_active,
       sites, referrals, fovs, consents, rands, therapy_area, phase, indication, costs,
       CAST(sum(costs) OVER (PARTITION BY country) AS DOUBLE)
         / nullif(CAST(sum(referrals) OVER (PARTITION BY country) AS DOUBLE), 0) AS country_cpr
FROM joined
