-- Median site latitude and longitude per country code (UK as GB) and overall.
WITH s AS (SELECT CASE WHEN country_code = 'UK' THEN 'GB' ELSE country_code END AS cc, latitude, longitude FROM sites)
SELECT cc AS country_code, median(latitude) AS center_lat, median(longitude) AS center_lon, count(*) AS sites FROM s GROUP BY cc
UNION ALL
SELECT 'ALL', median(latitude), median(longitude), count(*) FROM s
