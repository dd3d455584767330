-- One row per ad occurrence in every page that parses as JSON, with creative fields and the
-- first insight's reach, impressions and clicks read as whole numbers.
WITH pages AS (
  SELECT page_id, fetched_at, CAST(payload AS JSON) AS j FROM ad_payloads WHERE json_valid(payload)
),
ads AS (
  SELECT p.page_id, p.fetched_at, CAST(a.key AS INTEGER) AS position, a.value AS ad
  FROM pages p, json_each(p.j, '$.data') a
)
SELECT page_id, position, fetched_at, ad ->> '$.id' AS ad_id,
       ad ->> '$.creative.title' AS title, ad ->> '$.creative.body' AS body,
       ad ->> '$.creative.image_url' AS image_url,
       coalesce(ad ->> '$.creative.call_to_action_type', ad ->> '$.creative.call_to_action') AS call_to_action,
       TRY_CAST(trunc(TRY_CAST(ad ->> '$.insights.data[0].reach' AS DOUBLE)) AS BIGINT) AS reach,
       TRY_CAST(trunc(TRY_CAST(ad ->> '$.insights.data[0].impressions' AS DOUBLE)) AS BIGINT) AS impressions,
       TRY_CAST(trunc(TRY_CAST(ad ->> '$.insights.data[0].clicks' AS DOUBLE)) AS BIGINT) AS clicks
FROM ads
