-- Each user's first file creation and first share in their first week.
SELECT
    user_id,
    min(event_time) FILTER (event_type = 'file_created') AS first_created,
    min(event_time) FILTER (event_type = 'file_shared') AS first_shared,
    CASE WHEN count(DISTINCT event_type) = 2 THEN greatest(first_created, first_shared) END
        AS activated_at
FROM user_events
JOIN app_users USING (user_id)
WHERE event_type IN ('file_created', 'file_shared')
    AND event_time BETWEEN signup_date AND signup_date + 7
GROUP BY user_id
