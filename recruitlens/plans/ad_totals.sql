-- over: ingest_ad_payloads
-- Impressions, clicks and spend per ad (latest occurrence of each ad id) from the outcome metrics.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY fetched_at DESC, page_id DESC, position) AS rn
    FROM ingest_ad_payloads)
  WHERE rn = 1
)
SELECT a.ad_id, any_value(a.title) AS title, any_value(a.body) AS body,
       coalesce(sum(o.value) FILTER (WHERE o.milestone = 'Impressions'), 0) AS impressions,
       coalesce(sum(o.value) FILTER (WHERE o.milestone = 'Clicks'), 0) AS clicks,
       coalesce(sum(o.value) FILTER (WHERE o.milestone = 'Spend'), 0) AS spend
FROM latest a JOIN ad_outcomes o ON o.content = a.ad_id
WHERE o.milestone IN ('Impressions', 'Clicks', 'Spend')
GROUP BY a.ad_id
