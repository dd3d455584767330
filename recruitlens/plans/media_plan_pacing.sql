-- Planned and booked spend per protocol, channel and month, with running totals.
WITH planned AS (
  SELECT regexp_replace(protocol, '^\s+|\s+$', '', 'g') AS protocol, channel,
         CAST(try_strptime('1 ' || lower(regexp_replace(month, '^\s+|\s+$', '', 'g')), '%d %b %y') AS DATE) AS month,
         sum(spend) AS planned
  FROM media_plans
  WHERE spend IS NOT NULL AND regexp_full_match(lower(regexp_replace(month, '^\s+|\s+$', '', 'g')), '[a-z]{3} [0-9]{2}')
    AND try_strptime('1 ' || lower(regexp_replace(month, '^\s+|\s+$', '', 'g')), '%d %b %y') IS NOT NULL
  GROUP BY 1, 2, 3
),
actual AS (
  SELECT regexp_replace(protocol, '^\s+|\s+$', '', 'g') AS protocol, channel,
         CAST(date_trunc('month', spend_date) AS DATE) AS month, sum(value) AS actual
  FROM costs WHERE value IS NOT NULL GROUP BY 1, 2, 3
),
months AS (
  SELECT protocol, channel, month, coalesce(planned, 0) AS planned, coalesce(actual, 0) AS actual
  FROM planned FULL JOIN actual USING (protocol, channel, month)
)
SELECT protocol, channel, month, planned, actual, actual - planned AS difference,
       CAST(actual AS DOUBLE) / nullif(CAST(planned AS DOUBLE), 0) AS pace,
       sum(planned) OVER w AS planned_to_date, sum(actual) OVER w AS actual_to_date
FROM months
WINDOW w AS (PARTITION BY protocol, channel ORDER BY month)
