-- Outcomes in the trial system of current, non-test referrals, per screened protocol and campaign record type.
WITH cur AS (
  SELECT * FROM enrolments
  QUALIFY row_number() OVER (PARTITION BY enrolment_id ORDER BY loaded_at DESC, status_ts DESC, status DESC NULLS LAST) = 1
),
kept AS (
  SELECT c.*, regexp_replace(c.study_id, '^\s+|\s+$', '', 'g') AS own
  FROM cur c JOIN sites s USING (site_id)
  WHERE s.name IS NOT NULL AND lower(s.name) NOT LIKE '%test%'
    AND NOT coalesce(lower(c.utm_source) LIKE '%test%' OR lower(c.utm_source) LIKE '%uat%', false)
)
SELECT CASE left(k.screening_id, 3) WHEN 'AB0' THEN 'QX1-101' WHEN 'BI1' THEN 'ZR2-102' WHEN 'CP2' THEN 'KT3-103'
                                    ELSE own END AS protocol,
       p.record_type, count(DISTINCT participant_id) AS referrals,
       count(DISTINCT participant_id) FILTER (t.trial_status IS NOT NULL) AS in_trial,
       count(DISTINCT participant_id) FILTER (t.trial_status = 'Screening') AS screening,
       count(DISTINCT participant_id) FILTER (t.trial_status = 'Screen Failed') AS screen_failed,
       count(DISTINCT participant_id) FILTER (t.trial_status = 'Enrolled') AS enrolled,
       count(DISTINCT participant_id) FILTER (t.trial_status = 'Randomized' OR t.randomized_date IS NOT NULL) AS randomized,
       count(DISTINCT participant_id) FILTER (t.trial_status = 'Withdrawn') AS withdrawn
FROM kept k
LEFT JOIN campaigns p USING (attribution_id)
LEFT JOIN trial_records t ON t.protocol = own AND replace(t.patient_id, '-', '') = replace(k.screening_id, '-', '')
GROUP BY 1, 2
