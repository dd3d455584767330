-- Lookup texts of unlocated sites that no located site shares.
WITH s AS (
  SELECT *, CASE WHEN country_code = 'UK' THEN 'GB' ELSE country_code END AS cc,
         latitude IS NOT NULL AND longitude IS NOT NULL AS is_located
  FROM sites
),
l AS (
  SELECT is_located,
         CASE WHEN address IS NOT NULL AND city IS NOT NULL AND zip IS NOT NULL AND cc IS NOT NULL
                THEN address || ', ' || city || ', ' || zip || ', ' || cc
              WHEN (address IS NULL OR zip IS NULL) AND city IS NOT NULL AND cc IS NOT NULL
                THEN city || ', ' || cc END AS lookup
  FROM s
)
SELECT DISTINCT lookup FROM l
WHERE NOT is_located AND lookup IS NOT NULL
  AND lookup NOT IN (SELECT lookup FROM l WHERE is_located AND lookup IS NOT NULL)
