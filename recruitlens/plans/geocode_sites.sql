-- Sites located from the address list, by their full address or else by their city.
WITH s AS (
  SELECT *, CASE country_code WHEN 'UK' THEN 'GB' ELSE country_code END AS cc FROM sites
),
g AS (SELECT * FROM gazetteer WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT site_id, CASE WHEN a.address IS NOT NULL THEN a.latitude ELSE c.latitude END AS latitude,
       CASE WHEN a.address IS NOT NULL THEN a.longitude ELSE c.longitude END AS longitude,
       CASE WHEN a.address IS NOT NULL THEN 'address' WHEN c.address IS NOT NULL THEN 'city' END AS matched
FROM s LEFT JOIN g a ON a.address = s.address || ', ' || s.city || ', ' || s.zip || ', ' || s.cc
       LEFT JOIN g c ON c.address = s.city || ', ' || s.cc
