-- Referrals waiting more than seven whole days for first contact as of 2025-01-01, ranked per site.
WITH ranked AS (
  SELECT e.*, row_number() OVER (PARTITION BY enrolment_id
           ORDER BY loaded_at DESC, status_ts DESC, status DESC NULLS LAST) AS rn
  FROM enrolments e
),
cur AS (SELECT * EXCLUDE (rn), regexp_replace(study_id, '^\s+|\s+$', '', 'g') AS protocol FROM ranked WHERE rn = 1),
w AS (SELECT enrolment_id, site_id, protocol,
             CAST(floor((epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(ref_ts)) / 86400000000) AS INTEGER) AS days_waiting
      FROM cur WHERE status IN ('Received', 'Pending Referral') AND ref_ts <= TIMESTAMP '2025-01-01 00:00:00')
SELECT w.enrolment_id, w.site_id, s.name AS site_name, w.protocol, w.days_waiting,
       CAST(row_number() OVER (PARTITION BY w.site_id ORDER BY w.days_waiting DESC, w.enrolment_id) AS INTEGER) AS rank
FROM w LEFT JOIN sites s USING (site_id) WHERE w.days_waiting > 7
