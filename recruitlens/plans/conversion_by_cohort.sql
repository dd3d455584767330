-- Share of each referral month's participants that reached a stage within so many weeks, as of 2025-01-01.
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
people AS (
  SELECT k.protocol, participant_id, min(ref_date) AS referred, min(visit_date) AS fov, min(consent_date) AS consent,
         min(coalesce(t.trial_date, k.enrolled_date, k.randomized_date)) AS rand
  FROM kept k LEFT JOIN trial t ON t.protocol = k.protocol AND t.pid = replace(k.screening_id, '-', '')
  WHERE ref_date <= DATE '2025-01-01' GROUP BY 1, 2
),
long AS (
  SELECT protocol, CAST(date_trunc('month', referred) AS DATE) AS month, referred, stage, reached_on
  FROM (SELECT protocol, referred, 'fov' AS stage, fov AS reached_on FROM people
        UNION ALL SELECT protocol, referred, 'consent', consent FROM people
        UNION ALL SELECT protocol, referred, 'rand', rand FROM people)
)
SELECT protocol, month, stage, w.week, count(*) AS participants,
       count(*) FILTER (reached_on - referred <= 7 * w.week) AS reached,
       count(*) FILTER (reached_on - referred <= 7 * w.week) / count(*)::DOUBLE AS share
FROM long, (SELECT CAST(unnest(range(1, 27)) AS INTEGER) AS week) w
WHERE last_day(month) + 7 * w.week <= DATE '2025-01-01'
GROUP BY 1, 2, 3, 4
