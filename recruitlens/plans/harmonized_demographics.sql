-- One race and one ethnicity per current enrolment, from the trial record (lowest record_id of the
-- protocol and hyphen-free patient id) or else from the coded multi-select answer.
WITH ranked AS (
  SELECT e.*, row_number() OVER (PARTITION BY enrolment_id
           ORDER BY loaded_at DESC, status_ts DESC, status DESC NULLS LAST) AS rn
  FROM enrolments e
),
cur AS (SELECT * EXCLUDE (rn), regexp_replace(study_id, '^\s+|\s+$', '', 'g') AS protocol FROM ranked WHERE rn = 1),
trial AS (
  SELECT protocol, pid, race AS t_race, ethnicity AS t_eth FROM (
    SELECT *, replace(patient_id, '-', '') AS pid,
           row_number() OVER (PARTITION BY protocol, replace(patient_id, '-', '') ORDER BY record_id) AS rn
    FROM trial_records WHERE patient_id IS NOT NULL)
  WHERE rn = 1
),
joined AS (
  SELECT c.enrolment_id, c.ethnicity_codes AS codes, lower(t.t_race) AS lr, lower(t.t_eth) AS le
  FROM cur c LEFT JOIN trial t ON t.protocol = c.protocol AND t.pid = replace(c.screening_id, '-', '')
),
coded AS (
  SELECT *, replace(codes, '1- Hispanic/Latino;', '') AS rest,
         replace(regexp_replace(replace(codes, '1- Hispanic/Latino;', ''), '[0-9\s-]', '', 'g'),
                 'Hispanic/Latino;', '') AS single,
         CASE WHEN lr IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(lr) + 1),
           lambda i: CASE WHEN i = 1 OR NOT regexp_matches(lr[i - 1], '[\p{L}\p{N}]') THEN upper(lr[i]) ELSE lr[i] END), '')
         END AS t_race_title,
         CASE WHEN le IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(le) + 1),
           lambda i: CASE WHEN i = 1 OR NOT regexp_matches(le[i - 1], '[\p{L}\p{N}]') THEN upper(le[i]) ELSE le[i] END), '')
         END AS t_eth_title
  FROM joined
),
eth AS (
  SELECT *, coalesce(t_eth_title,
                     CASE WHEN regexp_matches(codes, '^1. Hispanic/Latino') THEN 'Hispanic/Latino' END) AS e0
  FROM coded
)
SELECT enrolment_id,
       coalesce(t_race_title,
                CASE WHEN rest LIKE '%;%' THEN 'Two or more races'
                     WHEN single = 'Caucasian/White' THEN 'White'
                     WHEN single = 'Prefernottosay' THEN 'Prefer not to say'
                     ELSE single END) AS race,
       CASE WHEN lower(e0) = 'hispanic or latino' THEN 'Hispanic/Latino'
            WHEN e0 IS NULL THEN 'Not Hispanic Or Latino' ELSE e0 END AS ethnicity
FROM eth
