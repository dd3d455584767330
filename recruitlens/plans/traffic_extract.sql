-- Daily traffic by property, place, normalised source and medium over the whole event span.
WITH e AS (
  SELECT *, CAST(ts AS DATE) AS date FROM web_events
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
SELECT property_id, date, country, city, source, medium, count(DISTINCT session_id) AS sessions,
       count(DISTINCT user_id) AS users, count(DISTINCT CASE WHEN engaged THEN user_id END) AS active_users
FROM s3 WHERE date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
GROUP BY ALL
