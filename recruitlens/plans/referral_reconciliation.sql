-- The fate of every landed referral record: counted by the funnel, or the first reason that leaves it out.
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY enrolment_id, loaded_at) AS copy,
         max(loaded_at) OVER (PARTITION BY enrolment_id) AS latest
  FROM enrolments
)
SELECT regexp_replace(e.study_id, '^\s+|\s+$', '', 'g') AS protocol,
       CASE WHEN copy > 1 THEN 'repeat' WHEN loaded_at < latest THEN 'superseded' WHEN s.site_id IS NULL THEN 'unknown site'
            WHEN s.name IS NULL THEN 'unnamed site' WHEN s.name ILIKE '%test%' THEN 'test site'
            WHEN e.utm_source ILIKE '%test%' OR e.utm_source ILIKE '%uat%' THEN 'test traffic' ELSE 'counted' END AS fate,
       count(*) AS records, count(DISTINCT enrolment_id) AS enrolments, count(DISTINCT participant_id) AS participants
FROM numbered e LEFT JOIN sites s USING (site_id)
GROUP BY 1, 2
