-- Accepted cost lines conformed to one row per protocol, channel, country and day.
WITH p AS (SELECT DISTINCT regexp_replace(protocol, '^\s+|\s+$', '', 'g') AS protocol FROM projects),
c AS (SELECT regexp_replace(protocol, '^\s+|\s+$', '', 'g') AS protocol, channel,
             CASE WHEN upper(country) = 'UK' THEN 'GB' ELSE upper(country) END AS country, spend_date, value
      FROM costs WHERE value IS NOT NULL)
SELECT protocol, channel, country, spend_date, sum(value) AS cost, count(*) AS lines
FROM c WHERE protocol IN (SELECT protocol FROM p) GROUP BY ALL
