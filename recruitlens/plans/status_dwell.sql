-- Days that referrals spent in each status, and open stays as of 2025-06-01.
WITH cur AS (
  SELECT * FROM enrolments
  QUALIFY row_number() OVER (PARTITION BY enrolment_id ORDER BY loaded_at DESC, status_ts DESC, status DESC NULLS LAST) = 1
),
refs AS (
  SELECT enrolment_id, regexp_replace(study_id, '^\s+|\s+$', '', 'g') AS protocol, ref_ts, status
  FROM cur WHERE ref_ts <= TIMESTAMP '2025-06-01'
),
changes AS (
  SELECT r.protocol, r.enrolment_id, r.ref_ts, l.old_value, l.changed_at, min(l.log_id) AS log_id
  FROM refs r JOIN status_log l USING (enrolment_id)
  WHERE l.field = 'status' AND l.changed_at BETWEEN r.ref_ts AND TIMESTAMP '2025-06-01'
  GROUP BY ALL
),
stays AS (
  SELECT protocol, old_value AS status, false AS open, (epoch_us(changed_at) - epoch_us(coalesce(
           lag(changed_at) OVER (PARTITION BY enrolment_id ORDER BY changed_at, log_id), ref_ts))) / 86400e6 AS days
  FROM changes
  UNION ALL
  SELECT r.protocol, r.status, true, (epoch_us(TIMESTAMP '2025-06-01') - epoch_us(coalesce(c.last, r.ref_ts))) / 86400e6
  FROM refs r LEFT JOIN (SELECT enrolment_id, max(changed_at) AS last FROM changes GROUP BY 1) c USING (enrolment_id)
)
SELECT protocol, status, count(*) FILTER (NOT open) AS stays, avg(days) FILTER (NOT open) AS mean_days,
       quantile_disc(days, 0.5) FILTER (NOT open) AS median_days, quantile_disc(days, 0.9) FILTER (NOT open) AS p90_days,
       count(*) FILTER (open) AS open_stays, avg(days) FILTER (open) AS open_mean_days
FROM stays GROUP BY 1, 2
