-- Media plans from monthly cost lines (trimmed protocol and channel; a month's spend is the sum of its
-- non-NULL values, at least 0) spread evenly over each month's days, one row per plan day from the
-- first day of its first spend month to the last day of its last. Conversions of type (1, 250, 0),
-- (2, 1000, 14) and (3, 5000, 30) as (type, unit cost, delay in days): conv on a day is the floor of
-- the cumulative spend through (day - delay) over the unit cost, less the same through the day before.
-- Cumulative spend is exact: cents times 377580 (the least common multiple of 28, 29, 30 and 31)
-- divided by the month's length is a whole number; the divisors are unit cost x 100 x 377580.
WITH plans AS (
  SELECT regexp_replace(protocol, '^\s+|\s+$', '', 'g') AS protocol, channel,
         CAST(date_trunc('month', spend_date) AS DATE) AS month, greatest(sum(value), 0) AS spend
  FROM costs WHERE value IS NOT NULL GROUP BY 1, 2, 3
),
bounds AS (SELECT protocol, channel, min(month) AS first, max(last_day(month)) AS last FROM plans GROUP BY 1, 2),
cal AS (
  SELECT protocol, channel, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS date FROM bounds
),
days AS (
  SELECT c.protocol, c.channel, c.date,
         coalesce(CAST(p.spend AS DOUBLE) / day(last_day(c.date)), 0) AS daily_spend,
         coalesce(CAST(p.spend * 100 AS HUGEINT) * (377580 // day(last_day(c.date))), 0) AS scaled
  FROM cal c LEFT JOIN plans p
    ON p.protocol = c.protocol AND p.channel IS NOT DISTINCT FROM c.channel
   AND p.month = CAST(date_trunc('month', c.date) AS DATE)
),
cum AS (SELECT *, sum(scaled) OVER (PARTITION BY protocol, channel ORDER BY date) AS total FROM days),
offsets AS (SELECT *, unnest([0, 1, 14, 15, 30, 31]) AS lag_n FROM cum),
through AS (
  SELECT d.protocol, d.channel, d.date, d.daily_spend, d.lag_n, coalesce(x.total, 0) AS total
  FROM offsets d
  LEFT JOIN cum x ON x.protocol = d.protocol AND x.channel IS NOT DISTINCT FROM d.channel
                 AND x.date = d.date - d.lag_n
)
SELECT protocol, channel, date, any_value(daily_spend) AS daily_spend,
       CAST(max(total // CAST(9439500000 AS HUGEINT)) FILTER (WHERE lag_n = 0)
            - max(total // CAST(9439500000 AS HUGEINT)) FILTER (WHERE lag_n = 1) AS BIGINT) AS conv_1,
       CAST(max(total // CAST(37758000000 AS HUGEINT)) FILTER (WHERE lag_n = 14)
            - max(total // CAST(37758000000 AS HUGEINT)) FILTER (WHERE lag_n = 15) AS BIGINT) AS conv_2,
       CAST(max(total // CAST(188790000000 AS HUGEINT)) FILTER (WHERE lag_n = 30)
            - max(total // CAST(188790000000 AS HUGEINT)) FILTER (WHERE lag_n = 31) AS BIGINT) AS conv_3
FROM through GROUP BY protocol, channel, date
