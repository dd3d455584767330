-- Daily sessions against referrals per normalised source.
WITH ranked AS (
  SELECT e.*, row_number() OVER (PARTITION BY enrolment_id
           ORDER BY loaded_at DESC, status_ts DESC, status DESC NULLS LAST) AS rn
  FROM enrolments e
),
cur AS (SELECT * EXCLUDE (rn), regexp_replace(study_id, '^\s+|\s+$', '', 'g') AS protocol FROM ranked WHERE rn = 1),
s AS (SELECT CAST(ts AS DATE) AS date,
             CASE WHEN x IS NULL OR x = '(direct)' THEN 'direct' WHEN x IN ('fb', 'instagram') THEN 'facebook' ELSE x END AS source,
             count(DISTINCT session_id) AS sessions
      FROM (SELECT *, lower(regexp_replace(source, '^\s+|\s+$', '', 'g')) AS x FROM web_events) GROUP BY ALL),
r AS (SELECT CAST(ref_ts AS DATE) AS date,
             CASE WHEN x IS NULL OR x = '(direct)' THEN 'direct' WHEN x IN ('fb', 'instagram') THEN 'facebook' ELSE x END AS source,
             count(DISTINCT participant_id) AS referrals
      FROM (SELECT *, lower(regexp_replace(utm_source, '^\s+|\s+$', '', 'g')) AS x FROM cur) GROUP BY ALL)
SELECT coalesce(s.date, r.date) AS date, coalesce(s.source, r.source) AS source, coalesce(s.sessions, 0) AS sessions,
       coalesce(r.referrals, 0) AS referrals, coalesce(r.referrals, 0) / nullif(s.sessions, 0)::DOUBLE AS rate
FROM s FULL JOIN r ON s.date = r.date AND s.source = r.source
