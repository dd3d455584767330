-- Every outcome by content and milestone, with the latest landed version of the ad of that id where there is one.
WITH pages AS (
  SELECT * FROM ad_payloads WHERE json_valid(payload)
),
ads AS (
  SELECT page_id, fetched_at, unnest(CAST(json_extract(payload, '$.data[*]') AS JSON[])) AS ad,
         generate_subscripts(CAST(json_extract(payload, '$.data[*]') AS JSON[]), 1) AS position
  FROM pages
),
latest AS (
  SELECT ad->>'$.id' AS ad_id, ad->>'$.creative.title' AS title, ad->>'$.creative.body' AS body,
         ad->>'$.creative.image_url' AS image_url
  FROM ads WHERE ad->>'$.id' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ad->>'$.id' ORDER BY fetched_at DESC, page_id DESC, position) = 1
)
SELECT o.content, o.milestone, count(*) AS outcomes, sum(o.value) AS value, sum(o.segment_value) AS segment_value,
       any_value(a.ad_id) IS NOT NULL AS ad_known, any_value(a.title) AS title, any_value(a.body) AS body,
       any_value(a.image_url) AS image_url
FROM ad_outcomes o LEFT JOIN latest a ON a.ad_id = o.content
GROUP BY 1, 2
