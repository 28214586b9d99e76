SELECT l.file_id, l.line_no, f.batch_date, l.uniq_id, l.date_time, l.action_id, l.customer_id,
       l.quantity, 'shipped' AS status
FROM activity_log_rows l JOIN feed_files f ON f.file_id = l.file_id
WHERE f.feed = 'user_activity_log'
QUALIFY NOT list_contains(f.header, 'uniq_id')
     OR row_number() OVER (PARTITION BY l.file_id, l.uniq_id ORDER BY l.line_no) = 1
