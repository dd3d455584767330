-- Monthly spend, referrals and cost per referral per protocol and country, with change from the previous month.
WITH ranked AS (
  SELECT e.*, row_number() OVER (PARTITION BY enrolment_id
           ORDER BY loaded_at DESC, status_ts DESC, status DESC NULLS LAST) AS rn
  FROM enrolments e
),
cur AS (SELECT * EXCLUDE (rn), regexp_replace(study_id, '^\s+|\s+$', '', 'g') AS protocol FROM ranked WHERE rn = 1),
r AS (SELECT c.protocol, CASE WHEN s.country_code = 'UK' THEN 'GB' ELSE s.country_code END AS country,
             CAST(date_trunc('month', c.ref_ts) AS DATE) AS month, count(DISTINCT c.participant_id) AS referrals
      FROM cur c LEFT JOIN sites s USING (site_id) GROUP BY ALL),
sp AS (SELECT regexp_replace(protocol, '^\s+|\s+$', '', 'g') AS protocol, CASE WHEN country = 'UK' THEN 'GB' ELSE country END AS country,
              CAST(date_trunc('month', spend_date) AS DATE) AS month, sum(value) AS spend
       FROM costs WHERE value IS NOT NULL GROUP BY ALL),
b AS (SELECT coalesce(r.protocol, sp.protocol) AS protocol, coalesce(r.country, sp.country) AS country,
             coalesce(r.month, sp.month) AS month, coalesce(sp.spend, 0) AS spend, coalesce(r.referrals, 0) AS referrals
      FROM r FULL JOIN sp ON r.protocol IS NOT DISTINCT FROM sp.protocol AND r.country IS NOT DISTINCT FROM sp.country AND r.month = sp.month),
c AS (SELECT *, spend::DOUBLE / nullif(referrals, 0) AS cpr FROM b)
SELECT c.protocol, c.country, c.month, c.spend, c.referrals, c.cpr,
       CASE WHEN c.cpr <> 0 AND p.cpr <> 0 THEN c.cpr / p.cpr - 1 END AS cpr_change
FROM c LEFT JOIN c p ON c.protocol IS NOT DISTINCT FROM p.protocol AND c.country IS NOT DISTINCT FROM p.country
  AND p.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)
