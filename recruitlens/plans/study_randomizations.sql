-- over: referral_funnel
-- Randomizations of direct recruitment beside those of the whole study, as either trial system counts them.
WITH study AS (
  SELECT regexp_replace(protocol, '^\s+|\s+$', '', 'g') AS protocol,
         count(*) FILTER (patient_id IS NOT NULL AND randomized_date IS NOT NULL) AS study_rands
  FROM trial_records GROUP BY 1
  UNION
  SELECT regexp_replace(protocol, '^\s+|\s+$', '', 'g'),
         count(*) FILTER (subject_code IS NOT NULL AND (subject_status = 'Randomized' OR randomized_date IS NOT NULL))
  FROM irt_subjects GROUP BY 1
),
direct AS (SELECT protocol, CAST(sum(randomized) AS BIGINT) AS dtp_rands FROM referral_funnel GROUP BY 1),
both_known AS (SELECT * FROM direct JOIN study USING (protocol))
SELECT p.protocol, study_rands, dtp_rands, dtp_rands / nullif(study_rands, 0)::DOUBLE AS share
FROM (SELECT DISTINCT regexp_replace(protocol, '^\s+|\s+$', '', 'g') AS protocol FROM projects) p
LEFT JOIN both_known USING (protocol)
