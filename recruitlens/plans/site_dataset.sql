-- One row per site: stored coordinates, else the medians of located sites in the same city and
-- country; tier colour; distinct referred participants among current enrolments; display label.
WITH s AS (SELECT *, CASE WHEN country_code = 'UK' THEN 'GB' ELSE country_code END AS cc FROM sites),
centres AS (
  SELECT city, cc, median(latitude) AS mlat, median(longitude) AS mlon FROM s
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND city IS NOT NULL AND cc IS NOT NULL
  GROUP BY city, cc
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY enrolment_id
           ORDER BY loaded_at DESC, status_ts DESC, status DESC NULLS LAST) AS rn
  FROM enrolments
),
refs AS (SELECT site_id, count(DISTINCT participant_id) AS referrals FROM ranked WHERE rn = 1 GROUP BY site_id),
filled AS (
  SELECT s.*, s.latitude IS NOT NULL AND s.longitude IS NOT NULL AS own, c.mlat, c.mlon,
         CAST(coalesce(r.referrals, 0) AS BIGINT) AS refs
  FROM s LEFT JOIN centres c ON c.city = s.city AND c.cc = s.cc
  LEFT JOIN refs r ON r.site_id = s.site_id
)
SELECT site_id, site_number, name,
       CASE WHEN own THEN latitude ELSE mlat END AS latitude,
       CASE WHEN own THEN longitude ELSE mlon END AS longitude,
       CASE WHEN lower(potential_tier) = 'high' AND lower(enrolling_tier) = 'high' THEN 'green'
            WHEN lower(potential_tier) = 'high' AND lower(enrolling_tier) = 'low' THEN 'lightgreen'
            WHEN lower(potential_tier) = 'low' AND lower(enrolling_tier) = 'high' THEN 'orange'
            WHEN lower(potential_tier) = 'low' AND lower(enrolling_tier) = 'low' THEN 'red'
            ELSE 'blue' END AS colour,
       refs AS referrals,
       name || ' (' || CAST(refs AS VARCHAR) || ' referrals)' AS label
FROM filled
