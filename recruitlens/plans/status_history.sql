-- Comma-joined earlier statuses past first contact, per enrolment.
SELECT enrolment_id, string_agg(old_value, ',' ORDER BY old_value COLLATE "binary") AS status_history
FROM status_log
WHERE field = 'status' AND old_value IS NOT NULL
  AND old_value NOT IN ('Received', 'Contact Attempt in Progress', 'Unable to Reach', 'Referral Accepted', 'Contact Attempted')
GROUP BY enrolment_id
