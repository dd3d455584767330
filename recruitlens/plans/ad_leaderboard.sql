-- over: ingest_ad_payloads
-- Top 50 creatives (ads with equal title and body) by segment referrals, segment sessions, referrals
-- and sessions, from the latest record of each ad and its Sessions and Referrals outcomes.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY fetched_at DESC, page_id DESC, position) AS rn
    FROM ingest_ad_payloads)
  WHERE rn = 1
),
outcomes AS (
  SELECT content,
         coalesce(sum(value) FILTER (WHERE milestone = 'Sessions'), 0) AS sessions,
         coalesce(sum(value) FILTER (WHERE milestone = 'Referrals'), 0) AS referrals,
         coalesce(sum(segment_value) FILTER (WHERE milestone = 'Sessions'), 0) AS segment_sessions,
         coalesce(sum(segment_value) FILTER (WHERE milestone = 'Referrals'), 0) AS segment_referrals
  FROM ad_outcomes WHERE milestone IN ('Sessions', 'Referrals') GROUP BY content
),
ads AS (SELECT l.*, o.* EXCLUDE (content) FROM latest l JOIN outcomes o ON o.content = l.ad_id),
creatives AS (
  SELECT min(ad_id) AS ad_id, title, body,
         arg_min(image_url, ad_id) FILTER (WHERE image_url IS NOT NULL) AS image_url,
         arg_min(call_to_action, ad_id) FILTER (WHERE call_to_action IS NOT NULL) AS call_to_action,
         sum(sessions) AS sessions, sum(referrals) AS referrals,
         sum(segment_sessions) AS segment_sessions, sum(segment_referrals) AS segment_referrals
  FROM ads GROUP BY title, body
),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY segment_referrals DESC, segment_sessions DESC, referrals DESC,
                                        sessions DESC, ad_id) AS rank
  FROM creatives
)
SELECT CAST(rank AS INTEGER) AS rank, ad_id, title, body, image_url, call_to_action, sessions, referrals,
       segment_sessions, segment_referrals
FROM ranked WHERE rank <= 50
