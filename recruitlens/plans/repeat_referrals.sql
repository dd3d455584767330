-- Participants referred more than once to the same protocol.
WITH ranked AS (
  SELECT e.*, row_number() OVER (PARTITION BY enrolment_id
           ORDER BY loaded_at DESC, status_ts DESC, status DESC NULLS LAST) AS rn
  FROM enrolments e
),
cur AS (SELECT * EXCLUDE (rn), regexp_replace(study_id, '^\s+|\s+$', '', 'g') AS protocol FROM ranked WHERE rn = 1)
SELECT participant_id, protocol, count(*) AS enrolments, min(ref_ts) AS first_ref, max(ref_ts) AS last_ref,
       count(DISTINCT site_id) AS sites
FROM cur GROUP BY ALL HAVING count(*) > 1
