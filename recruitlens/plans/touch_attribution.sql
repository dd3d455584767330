-- Randomizations per channel by first, last and even credit among a participant's referrals, with spend.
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
touches AS (
  SELECT k.protocol, k.participant_id, k.enrolment_id, k.ref_ts,
         CASE WHEN p.channel = 'FB' OR lower(p.channel) = 'facebook' THEN 'Facebook' ELSE p.channel END AS channel,
         max(CASE WHEN k.randomized_date IS NOT NULL OR t.trial_date IS NOT NULL THEN 1 ELSE 0 END) OVER who AS won,
         row_number() OVER (who ORDER BY k.ref_ts, k.enrolment_id) AS nth, count(*) OVER who AS n
  FROM kept k LEFT JOIN campaigns p USING (attribution_id)
  LEFT JOIN trial t ON t.protocol = k.protocol AND t.pid = replace(k.screening_id, '-', '')
  WINDOW who AS (PARTITION BY k.protocol, k.participant_id)
),
credit AS (
  SELECT protocol, channel, count(DISTINCT participant_id) AS participants, sum(won) FILTER (nth = 1) AS first_touch,
         sum(won) FILTER (nth = n) AS last_touch, sum(won / n::DOUBLE) AS even_touch
  FROM touches GROUP BY 1, 2
),
spend AS (
  SELECT regexp_replace(protocol, '^\s+|\s+$', '', 'g') AS protocol, channel, sum(value) AS spend
  FROM costs WHERE value IS NOT NULL GROUP BY 1, 2
)
SELECT protocol, channel, coalesce(participants, 0) AS participants, CAST(coalesce(first_touch, 0) AS BIGINT) AS first_touch,
       CAST(coalesce(last_touch, 0) AS BIGINT) AS last_touch, coalesce(even_touch, 0) AS even_touch, coalesce(spend, 0) AS spend,
       CAST(coalesce(spend, 0) AS DOUBLE) / nullif(first_touch, 0) AS cost_first,
       CAST(coalesce(spend, 0) AS DOUBLE) / nullif(last_touch, 0) AS cost_last,
       CAST(coalesce(spend, 0) AS DOUBLE) / nullif(even_touch, 0) AS cost_even
FROM credit FULL JOIN spend USING (protocol, channel)
