-- over: site_dataset
-- Stored site coordinates merged with the filled ones, one row per full address: resolved rows first,
-- then stored before new, then the lowest site id.
WITH s AS (
  SELECT *, address || ', ' || city || ', ' || zip || ', ' || CASE WHEN country_code = 'UK' THEN 'GB' ELSE country_code END
         AS full_address FROM sites
),
cand AS (
  SELECT full_address, site_id, latitude, longitude, 'existing' AS source, 0 AS pref FROM s
  UNION ALL
  SELECT s.full_address, d.site_id, d.latitude, d.longitude, 'new', 1
  FROM site_dataset d JOIN s ON s.site_id = d.site_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY full_address
           ORDER BY (latitude IS NOT NULL AND longitude IS NOT NULL) DESC, pref, site_id) AS rn
  FROM cand WHERE full_address IS NOT NULL
)
SELECT full_address, latitude, longitude, source FROM ranked WHERE rn = 1
