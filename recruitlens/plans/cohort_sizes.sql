-- People flagged 'Y' in every cohort column (name starting with 'cohort_' in any case).
SELECT regexp_replace(name, '^(?i)cohort_', '') AS cohort, CAST(count(*) FILTER (WHERE flag = 'Y') AS BIGINT) AS people
FROM (UNPIVOT (SELECT COLUMNS('(?i)^cohort_') FROM people) ON COLUMNS(*) INTO NAME name VALUE flag)
GROUP BY name
