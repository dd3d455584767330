-- Distinct indications per therapy area, sorted.
SELECT therapy_area, list_sort(list(DISTINCT indication) FILTER (WHERE indication IS NOT NULL)) AS indications
FROM projects WHERE therapy_area IS NOT NULL GROUP BY 1
