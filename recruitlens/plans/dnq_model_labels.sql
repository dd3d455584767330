-- over: ingest_label_responses
-- Disqualified referrals per category of their stored label; those without one count under NULL.
WITH ranked AS (
  SELECT e.*, row_number() OVER (PARTITION BY enrolment_id
           ORDER BY loaded_at DESC, status_ts DESC, status DESC NULLS LAST) AS rn
  FROM enrolments e
),
cur AS (SELECT * EXCLUDE (rn), regexp_replace(study_id, '^\s+|\s+$', '', 'g') AS protocol FROM ranked WHERE rn = 1),
k AS (
  SELECT *, CASE
    WHEN reason_code IN ('Does Not Meet Eligibility Criteria', 'Other') THEN CASE
      WHEN regexp_full_match(lower(status_note), 'no show|unable to reach', 'i') THEN 'No Show / Unable to Reach'
      WHEN regexp_full_match(lower(status_note), '.*not interested.*|.*hung up.*|.*no longer interested.*', 'i') THEN 'No Longer Interested'
      WHEN regexp_full_match(lower(status_note), '.*not in flare.*|.*not having symptoms.*', 'i') THEN 'Not in Flare'
      WHEN regexp_full_match(lower(status_note), 'exclusion #\d+.*', 'i') THEN 'Exclusion'
      WHEN regexp_full_match(lower(status_note), 'not on required medication', 'i') THEN 'Not on Required Medication'
      WHEN regexp_full_match(lower(status_note), 'inadequate documentation', 'i') THEN 'Inadequate Documentation'
      WHEN regexp_full_match(lower(status_note), '.*(location far|travel|another country).*', 'i') THEN 'Transportation Issues'
      ELSE 'Other' END
    ELSE reason_code END AS reason
  FROM cur WHERE status IN ('Contacted - Not Suitable', 'Pre-review Failed', 'Screen Failed')
),
kept AS (SELECT * FROM k WHERE reason IS NOT NULL AND status_note IS NOT NULL
         AND lower(reason) <> 'test' AND lower(status_note) <> 'test')
SELECT l.category, count(*) AS n FROM kept LEFT JOIN ingest_label_responses l USING (enrolment_id) GROUP BY 1
