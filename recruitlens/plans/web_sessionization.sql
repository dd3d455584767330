-- Visitor sessions per user and property split by a thirty-minute inactivity gap.
WITH e AS (SELECT DISTINCT * FROM web_events),
g AS (SELECT *, lag(ts) OVER (PARTITION BY user_id, property_id ORDER BY ts, event_id) AS prev FROM e),
n AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id, property_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, property_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       bool_or(engaged) AS engaged, first(source ORDER BY ts, event_id) AS source, first(medium ORDER BY ts, event_id) AS medium
FROM n GROUP BY user_id, property_id, sid
