-- Distinct non-null dates of every line of every file, uncleaned.
observed AS (
    SELECT DISTINCT d FROM (
        SELECT CAST(date_time AS DATE) AS d FROM order_log_rows
        UNION ALL SELECT CAST(date_time AS DATE) FROM activity_log_rows
        UNION ALL SELECT date_id FROM research_rows)
    WHERE d IS NOT NULL
)
