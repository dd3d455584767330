-- Share of each response class with row and feature counts.
WITH l AS (SELECT CASE WHEN responded = 'Y' THEN 1 ELSE 0 END AS label FROM people),
f AS (SELECT count(*) - 2 AS features FROM (DESCRIBE people))
SELECT label, count(*) AS rows, count(*) / sum(count(*)) OVER ()::DOUBLE AS share, CAST((SELECT features FROM f) AS INTEGER) AS features
FROM l GROUP BY label
