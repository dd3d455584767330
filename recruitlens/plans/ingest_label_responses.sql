-- The first label line of every enrolment in the stored labelling replies.
WITH lines AS (
  SELECT response_id, unnest(string_split(text, chr(10))) AS raw,
         CAST(generate_subscripts(string_split(text, chr(10)), 1) AS INTEGER) AS line
  FROM label_responses
),
fields AS (
  SELECT *, list_transform(string_split(raw, '|'), lambda f: regexp_replace(f, '^\s+|\s+$', '', 'g')) AS f FROM lines
),
labels AS (
  SELECT TRY_CAST(f[3] AS BIGINT) AS enrolment_id, nullif(f[1], '') AS reason, f[2] AS category, response_id, line
  FROM fields
  WHERE len(f) = 3 AND f[2] <> '' AND regexp_full_match(f[3], '[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
)
SELECT * FROM labels
QUALIFY row_number() OVER (PARTITION BY enrolment_id ORDER BY response_id, line) = 1
