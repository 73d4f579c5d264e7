-- Delivered file names with no attempt whose status is 'loaded'.
WITH files AS (
    SELECT file_name, MIN(arrived_at) AS first_arrived_at
    FROM landing_lines
    GROUP BY file_name
),
attempts AS (
    SELECT file_name, lower(trim(status, ' ')) AS status,
           ROW_NUMBER() OVER (PARTITION BY file_name
                              ORDER BY started_at DESC NULLS LAST, attempt_id DESC) AS recency
    FROM load_attempts
),
per_file AS (
    SELECT file_name,
           COUNT(*) AS attempts,
           MAX(CASE WHEN recency = 1 THEN status END) AS last_status,
           bool_or(status = 'loaded') AS loaded
    FROM attempts
    GROUP BY file_name
)
SELECT f.file_name, COALESCE(p.attempts, 0) AS attempts, p.last_status, f.first_arrived_at
FROM files f
LEFT JOIN per_file p USING (file_name)
WHERE NOT COALESCE(p.loaded, false)
