-- Referrals and outcomes per tracked source, medium and campaign.
WITH ranked AS (
  SELECT e.*, row_number() OVER (PARTITION BY enrolment_id
           ORDER BY loaded_at DESC, status_ts DESC, status DESC NULLS LAST) AS rn
  FROM enrolments e
),
cur AS (SELECT * EXCLUDE (rn), regexp_replace(study_id, '^\s+|\s+$', '', 'g') AS protocol FROM ranked WHERE rn = 1),
t AS (SELECT *, lower(regexp_replace(utm_source, '^\s+|\s+$', '', 'g')) AS source,
             replace(lower(utm_medium), ' ', '_') AS medium, utm_campaign AS campaign FROM cur)
SELECT protocol, source, medium, campaign, count(DISTINCT participant_id) AS referrals,
       count(DISTINCT CASE WHEN consent_date IS NOT NULL THEN participant_id END) AS consented,
       count(DISTINCT CASE WHEN randomized_date IS NOT NULL THEN participant_id END) AS randomized
FROM t WHERE NOT coalesce(contains(source, 'test') OR contains(source, 'uat'), false)
GROUP BY ALL
