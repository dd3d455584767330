-- Share of each study's randomizations that came through the direct-to-patient channel.
WITH ranked AS (
  SELECT e.*, row_number() OVER (PARTITION BY enrolment_id
           ORDER BY loaded_at DESC, status_ts DESC, status DESC NULLS LAST) AS rn
  FROM enrolments e
),
cur AS (SELECT * EXCLUDE (rn), regexp_replace(study_id, '^\s+|\s+$', '', 'g') AS protocol FROM ranked WHERE rn = 1),
dtp AS (SELECT protocol, count(DISTINCT participant_id) AS dtp_rands FROM cur
        WHERE source_type = 'DTP' AND randomized_date IS NOT NULL GROUP BY 1),
study AS (SELECT protocol, count(*) AS study_rands FROM trial_records
          WHERE patient_id IS NOT NULL AND (randomized_date IS NOT NULL OR coalesce(trial_status = 'Randomized', false))
          GROUP BY 1)
SELECT protocol, dtp_rands, study_rands, dtp_rands / study_rands::DOUBLE AS share
FROM dtp JOIN study USING (protocol) WHERE study_rands > 0
