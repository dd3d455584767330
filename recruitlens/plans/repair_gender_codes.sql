-- Gender codes outside F, M, U replaced by their upper-cased trimmed form when that form is valid.
SELECT enrolment_id, loaded_at, gender_code,
       CASE WHEN gender_code IS NULL OR gender_code IN ('F', 'M', 'U') THEN gender_code
            WHEN upper(trim(gender_code)) IN ('F', 'M', 'U') THEN upper(trim(gender_code))
            ELSE gender_code END AS gender_repaired
FROM enrolments
