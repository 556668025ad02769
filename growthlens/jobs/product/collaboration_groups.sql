-- Users connected by chains of common files.
WITH RECURSIVE touched AS (
    SELECT DISTINCT user_id, file_id FROM user_events
    WHERE user_id IS NOT NULL AND file_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.user_id AS one, b.user_id AS other FROM touched a JOIN touched b USING (file_id)
),
reachable AS (
    SELECT one AS origin, one AS user_id FROM links GROUP BY one HAVING one = min(other)
    UNION
    SELECT origin, other FROM reachable JOIN links ON one = user_id AND other > origin
),
members AS (
    SELECT user_id, min(origin) AS group_id FROM reachable GROUP BY user_id
),
sizes AS (
    SELECT group_id, count(DISTINCT user_id) AS group_users, count(DISTINCT file_id) AS group_files
    FROM members
    JOIN touched USING (user_id)
    GROUP BY group_id
)
SELECT user_id, group_id, group_users, group_files, count(*) FILTER (users > 1) AS joint_files
FROM (SELECT user_id, count(*) OVER (PARTITION BY file_id) AS users FROM touched)
JOIN members USING (user_id)
JOIN sizes USING (group_id)
GROUP BY ALL
