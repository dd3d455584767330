-- Spend, referrals and cost per referral and per randomization per vendor.
WITH ranked AS (
  SELECT e.*, row_number() OVER (PARTITION BY enrolment_id
           ORDER BY loaded_at DESC, status_ts DESC, status DESC NULLS LAST) AS rn
  FROM enrolments e
),
cur AS (SELECT * EXCLUDE (rn), regexp_replace(study_id, '^\s+|\s+$', '', 'g') AS protocol FROM ranked WHERE rn = 1),
r AS (SELECT cp.vendor_name, count(DISTINCT participant_id) AS referrals,
             count(DISTINCT CASE WHEN randomized_date IS NOT NULL THEN participant_id END) AS randomized
      FROM cur JOIN campaigns cp USING (attribution_id) GROUP BY 1),
s AS (SELECT vendor_name, sum(value) AS spend FROM costs WHERE value IS NOT NULL GROUP BY 1),
b AS (SELECT coalesce(r.vendor_name, s.vendor_name) AS vendor_name, coalesce(s.spend, 0) AS spend,
             coalesce(r.referrals, 0) AS referrals, coalesce(r.randomized, 0) AS randomized
      FROM r FULL JOIN s ON r.vendor_name IS NOT DISTINCT FROM s.vendor_name)
SELECT *, spend::DOUBLE / nullif(referrals, 0) AS cpr, spend::DOUBLE / nullif(randomized, 0) AS cost_per_rand FROM b
