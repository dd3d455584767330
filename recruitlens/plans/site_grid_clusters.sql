-- over: site_dataset
-- Located sites grouped into one-degree grid cells with counts, referral totals and centroids.
SELECT CAST(floor(latitude / 1.0) AS BIGINT) AS cell_lat, CAST(floor(longitude / 1.0) AS BIGINT) AS cell_lon,
       count(*) AS sites, CAST(sum(referrals) AS BIGINT) AS referrals,
       avg(latitude) AS center_lat, avg(longitude) AS center_lon
FROM site_dataset WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY 1, 2
