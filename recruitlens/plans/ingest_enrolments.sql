-- Current version of each enrolment among the rows that pass validation.
WITH ok AS (
  SELECT e.* FROM enrolments e
  JOIN sites s ON s.site_id = e.site_id
  WHERE regexp_replace(e.study_id, '^\s+|\s+$', '', 'g') IN
          (SELECT regexp_replace(protocol, '^\s+|\s+$', '', 'g') FROM projects)
    AND e.ref_ts IS NOT NULL AND (e.age IS NULL OR e.age BETWEEN 0 AND 110)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY enrolment_id
           ORDER BY loaded_at DESC, status_ts DESC, status DESC NULLS LAST) AS rn
  FROM ok
)
SELECT enrolment_id, participant_id, regexp_replace(study_id, '^\s+|\s+$', '', 'g') AS protocol, site_id,
       ref_ts, status, lower(consent_code) IN ('true', '1') AS consent,
       nullif(upper(regexp_replace(gender_code, '^\s+|\s+$', '', 'g')), '') AS gender, age, loaded_at
FROM ranked WHERE rn = 1
