WITH counts AS (
    SELECT file_id, count(*) AS n, count(DISTINCT uniq_id) + max(CASE WHEN uniq_id IS NULL THEN 1 ELSE 0 END) AS k
    FROM order_log_rows GROUP BY file_id
    UNION ALL
    SELECT file_id, count(*), count(DISTINCT uniq_id) + max(CASE WHEN uniq_id IS NULL THEN 1 ELSE 0 END)
    FROM activity_log_rows GROUP BY file_id
    UNION ALL
    SELECT file_id, count(*), count(*) FROM research_rows GROUP BY file_id
)
SELECT f.file_id, f.feed, f.batch_date, CAST(coalesce(c.n, 0) AS BIGINT) AS lines_read,
       CAST(CASE WHEN c.n IS NULL THEN 0 WHEN list_contains(f.header, 'uniq_id') THEN c.k ELSE c.n END AS BIGINT) AS lines_staged,
       CAST(coalesce(c.n, 0) - CASE WHEN c.n IS NULL THEN 0 WHEN list_contains(f.header, 'uniq_id') THEN c.k ELSE c.n END AS BIGINT) AS duplicate_lines
FROM feed_files f LEFT JOIN counts c ON c.file_id = f.file_id
