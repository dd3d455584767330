-- Sessions, users and active users for the thirty days before 2025-01-01, as stored.
SELECT property_id, CAST(ts AS DATE) AS date, country, city, source, medium, count(DISTINCT session_id) AS sessions,
       count(DISTINCT user_id) AS users, count(DISTINCT CASE WHEN engaged THEN user_id END) AS active_users
FROM web_events WHERE CAST(ts AS DATE) BETWEEN DATE '2024-12-02' AND DATE '2024-12-31'
GROUP BY ALL
