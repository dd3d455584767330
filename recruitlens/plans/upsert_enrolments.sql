-- The current-enrolment table after merging every landed batch: per enrolment_id the row with the
-- latest loaded_at, then the latest status_ts, then the greatest status.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY enrolment_id
           ORDER BY loaded_at DESC, status_ts DESC, status DESC NULLS LAST) AS rn
  FROM enrolments
)
SELECT enrolment_id, participant_id, study_id, status, status_ts, loaded_at FROM ranked WHERE rn = 1
