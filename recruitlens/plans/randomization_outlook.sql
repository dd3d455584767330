-- Randomizations of active projects as of 2025-01-01, and those expected from participants referred within 180 days.
WITH cur AS (
  SELECT * FROM enrolments
  QUALIFY row_number() OVER (PARTITION BY enrolment_id ORDER BY loaded_at DESC, status_ts DESC, status DESC NULLS LAST) = 1
),
kept AS (
  SELECT c.*, regexp_replace(c.study_id, '^\s+|\s+$', '', 'g') AS protocol, CAST(c.ref_ts AS DATE) AS ref_date
  FROM cur c JOIN sites s USING (site_id)
  WHERE s.name IS NOT NULL AND lower(s.name) NOT LIKE '%test%'
    AND NOT coalesce(lower(c.utm_source) LIKE '%test%' OR lower(c.utm_source) LIKE '%uat%', false)
),
trial AS (
  SELECT protocol, replace(patient_id, '-', '') AS pid, min(randomized_date) AS trial_date
  FROM trial_records WHERE patient_id IS NOT NULL GROUP BY 1, 2
),
dated AS (
  SELECT k.protocol, participant_id, ref_date, coalesce(t.trial_date, k.enrolled_date, k.randomized_date) AS rand
  FROM kept k LEFT JOIN trial t ON t.protocol = k.protocol AND t.pid = replace(k.screening_id, '-', '')
  WHERE ref_date <= DATE '2025-01-01'
),
people AS (
  SELECT protocol, participant_id, DATE '2025-01-01' - min(ref_date) AS age,
         CASE WHEN min(rand) FILTER (rand <= DATE '2025-01-01') IS NOT NULL
              THEN greatest(min(rand) FILTER (rand <= DATE '2025-01-01') - min(ref_date), 0) END AS wait
  FROM dated GROUP BY 1, 2
),
chances AS (
  SELECT o.protocol, o.participant_id,
         coalesce(count(*) FILTER (m.wait > o.age AND m.wait <= 180) / nullif(count(*) FILTER (m.wait IS NULL OR m.wait > o.age), 0)::DOUBLE, 0) AS chance
  FROM people o LEFT JOIN people m ON m.protocol = o.protocol AND m.age >= 180
  WHERE o.wait IS NULL AND o.age < 180
  GROUP BY 1, 2
),
sums AS (
  SELECT p.protocol, count(p.wait) AS rands, count(c.participant_id) AS open_participants, coalesce(sum(c.chance), 0) AS expected
  FROM people p LEFT JOIN chances c USING (protocol, participant_id) GROUP BY 1
)
SELECT r.protocol, coalesce(rands, 0) AS rands, coalesce(open_participants, 0) AS open_participants,
       coalesce(expected, 0) AS expected, coalesce(rands, 0) + coalesce(expected, 0) AS projected, target_rands,
       (coalesce(rands, 0) + coalesce(expected, 0)) / nullif(target_rands, 0) AS reach
FROM (SELECT regexp_replace(protocol, '^\s+|\s+$', '', 'g') AS protocol, target_rands FROM projects WHERE active) r
LEFT JOIN sums USING (protocol)
