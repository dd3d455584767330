-- over: harmonized_demographics
-- Funnel counts per protocol by harmonised race, ethnicity and gender over current non-test referrals,
-- with each group's share of the protocol's distinct referred participants.
WITH ranked AS (
  SELECT e.*, row_number() OVER (PARTITION BY enrolment_id
           ORDER BY loaded_at DESC, status_ts DESC, status DESC NULLS LAST) AS rn
  FROM enrolments e
),
cur AS (SELECT * FROM ranked WHERE rn = 1),
trial AS (
  SELECT DISTINCT protocol, replace(patient_id, '-', '') AS pid FROM trial_records
  WHERE randomized_date IS NOT NULL AND patient_id IS NOT NULL
),
base AS (
  SELECT c.*, regexp_replace(c.study_id, '^\s+|\s+$', '', 'g') AS protocol_t, d.race, d.ethnicity,
         nullif(upper(regexp_replace(c.gender_code, '^\s+|\s+$', '', 'g')), '') AS gender
  FROM cur c
  JOIN sites s ON c.site_id = s.site_id
  LEFT JOIN harmonized_demographics d ON d.enrolment_id = c.enrolment_id
  WHERE s.name IS NOT NULL AND lower(s.name) NOT LIKE '%test%'
    AND NOT coalesce(lower(c.utm_source) LIKE '%test%' OR lower(c.utm_source) LIKE '%uat%', false)
),
flagged AS (
  SELECT b.protocol_t AS protocol, b.race, b.ethnicity, b.gender, b.participant_id,
         (b.consent_date IS NOT NULL OR coalesce(lower(b.consent_code) = 'true', false)) AS cons,
         (b.randomized_date IS NOT NULL OR EXISTS (
            SELECT 1 FROM trial t WHERE t.protocol = b.protocol_t
              AND t.pid = replace(b.screening_id, '-', ''))) AS rnd
  FROM base b
),
totals AS (SELECT protocol, count(DISTINCT participant_id) AS n FROM flagged GROUP BY protocol)
SELECT f.protocol, race, ethnicity, gender,
       count(DISTINCT participant_id) AS referrals,
       count(DISTINCT CASE WHEN cons THEN participant_id END) AS consented,
       count(DISTINCT CASE WHEN rnd THEN participant_id END) AS randomized,
       count(DISTINCT participant_id) / nullif(any_value(t.n), 0) AS share
FROM flagged f JOIN totals t ON t.protocol IS NOT DISTINCT FROM f.protocol
GROUP BY f.protocol, race, ethnicity, gender
