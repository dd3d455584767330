-- over: ingest_ad_payloads
-- Ads with identical title and body collapsed into one creative; group totals repeat on each id.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY fetched_at DESC, page_id DESC, position) AS rn
    FROM ingest_ad_payloads)
  WHERE rn = 1
),
groups AS (
  SELECT title, body, list_sort(list(DISTINCT ad_id)) AS ad_ids,
         arg_min(image_url, ad_id) FILTER (WHERE image_url IS NOT NULL) AS image_url,
         arg_min(call_to_action, ad_id) FILTER (WHERE call_to_action IS NOT NULL) AS call_to_action,
         sum(reach) AS reach, sum(impressions) AS impressions, sum(clicks) AS clicks
  FROM latest GROUP BY title, body
)
SELECT l.ad_id, g.ad_ids, l.title, l.body, g.image_url, g.call_to_action,
       CAST(g.reach AS BIGINT) AS reach, CAST(g.impressions AS BIGINT) AS impressions,
       CAST(g.clicks AS BIGINT) AS clicks
FROM latest l JOIN groups g ON g.title IS NOT DISTINCT FROM l.title AND g.body IS NOT DISTINCT FROM l.body
