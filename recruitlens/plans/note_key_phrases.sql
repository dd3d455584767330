-- Top 20 words and adjacent word pairs of disqualification notes by summed, per-note L2-normalised
-- TF-IDF with idf = ln((1 + N) / (1 + df)) + 1. Notes are those the disqualification report keeps:
-- current enrolments in a failure status whose note and classified reason are present and not 'test'
-- (the classified reason is NULL or 'test' exactly when the stored reason code is). Scores are
-- compared at 12 significant digits, so mathematically equal ones are ordered by term.
WITH ranked AS (
  SELECT e.*, row_number() OVER (PARTITION BY enrolment_id
           ORDER BY loaded_at DESC, status_ts DESC, status DESC NULLS LAST) AS rn
  FROM enrolments e
),
kept AS (
  SELECT enrolment_id, status_note FROM ranked
  WHERE rn = 1 AND status IN ('Contacted - Not Suitable', 'Pre-review Failed', 'Screen Failed')
    AND reason_code IS NOT NULL AND status_note IS NOT NULL
    AND lower(reason_code) <> 'test' AND lower(status_note) <> 'test'
),
docs AS (
  SELECT enrolment_id AS doc, regexp_extract_all(lower(status_note), '[\p{L}\p{Nd}]{2,}') AS t FROM kept
),
terms AS (
  SELECT doc, unnest(t || CASE WHEN len(t) > 1
                               THEN list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])
                               ELSE [] END) AS term
  FROM docs
),
tf AS (SELECT doc, term, count(*) AS tf FROM terms GROUP BY doc, term),
idf AS (
  SELECT term, ln((1 + (SELECT count(*) FROM docs)) / (1 + count(*))) + 1 AS idf FROM tf GROUP BY term
),
w AS (SELECT doc, term, tf * idf AS w FROM tf JOIN idf USING (term)),
norm AS (SELECT doc, sqrt(sum(w * w)) AS nrm FROM w GROUP BY doc),
scores AS (SELECT term, sum(w / nrm) AS score FROM w JOIN norm USING (doc) GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY CAST(printf('%.11e', score) AS DOUBLE) DESC, term) AS INTEGER) AS rank,
       term, score
FROM scores ORDER BY CAST(printf('%.11e', score) AS DOUBLE) DESC, term LIMIT 20
