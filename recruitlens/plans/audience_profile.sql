-- Profile of the cohort_uc_sufferer cohort as of 2025-01-01: size, gender counts and mean ages, the
-- mean age, and each interest flag's share of its family's 'Y' answers.
WITH m AS (
  SELECT *, (2025 - birth_year) + (1 - birth_month) / 12.0 AS age_now FROM people WHERE cohort_uc_sufferer = 'Y'
),
flags AS (
  SELECT name, flag FROM (
    UNPIVOT (SELECT COLUMNS('^(hobby|music|owns|occupation|collect|card|diet|mailorder|invest|reading|donor|sport|travel|electronics|purchase|group|retail|treatment)_') FROM m)
    ON COLUMNS(*) INTO NAME name VALUE flag)
),
counts AS (
  SELECT regexp_extract(name, '^([a-z]+)_', 1) AS family, name, count(*) FILTER (WHERE flag = 'Y') AS y
  FROM flags GROUP BY name
)
SELECT 'size' AS section, 'uc_sufferer' AS label, CAST(count(*) AS DOUBLE) AS value FROM m
UNION ALL
SELECT 'gender_count', gender, CAST(count(*) AS DOUBLE) FROM m GROUP BY gender
UNION ALL
SELECT 'gender_mean_age', gender, avg(age_now) FROM m GROUP BY gender
UNION ALL
SELECT 'headline', 'mean_age', avg(age_now) FROM m
UNION ALL
SELECT 'affinity:' || family, replace(substr(name, length(family) + 2), '_', ' '),
       y / sum(y) OVER (PARTITION BY family)
FROM counts WHERE y > 0
