-- Every published traffic run of the default schedule: for each (run time, last date), the daily traffic
-- extract from 2023-01-01 to the last date counting only events received by the run time.
WITH runs(run_ts, last_date) AS (
  VALUES (TIMESTAMP '2024-07-01 06:00:00', DATE '2024-06-30'),
         (TIMESTAMP '2024-10-01 06:00:00', DATE '2024-09-30'),
         (TIMESTAMP '2025-01-01 06:00:00', DATE '2024-12-31')
),
e AS (
  SELECT r.run_ts, w.*, CAST(w.ts AS DATE) AS date
  FROM runs r JOIN web_events w ON w.received_at <= r.run_ts
   AND CAST(w.ts AS DATE) BETWEEN DATE '2023-01-01' AND r.last_date
), s1 AS (
  SELECT *, CASE WHEN lower(regexp_replace(source, '^\s+|\s+$', '', 'g')) IN ('fb', 'instagram') THEN 'facebook'
                 ELSE lower(regexp_replace(source, '^\s+|\s+$', '', 'g')) END AS src FROM e
), s2 AS (
  SELECT *, CASE WHEN coalesce(contains(src, 'google'), false) AND NOT coalesce(medium = 'cpc', false) THEN 'organic' ELSE medium END AS med FROM s1
), s3 AS (
  SELECT * EXCLUDE (source, medium, src, med),
         CASE WHEN src IS NULL OR src = '(direct)' THEN 'direct' ELSE src END AS source,
         replace(lower(CASE WHEN src IS NULL OR src = '(direct)' THEN 'none' ELSE med END), ' ', '_') AS medium
  FROM s2
)
SELECT run_ts, property_id, date, country, city, source, medium, count(DISTINCT session_id) AS sessions,
       count(DISTINCT user_id) AS users, count(DISTINCT CASE WHEN engaged THEN user_id END) AS active_users
FROM s3
GROUP BY ALL
