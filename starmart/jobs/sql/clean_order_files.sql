SELECT l.file_id, l.line_no, f.batch_date, l.uniq_id, l.date_time, l.city_id, l.city_name,
       l.customer_id, l.first_name, l.last_name, l.item_id, l.item_name, l.quantity, l.payment_amount,
       CASE WHEN list_contains(f.header, 'status') THEN l.status ELSE 'shipped' END AS status
FROM order_log_rows l JOIN feed_files f ON f.file_id = l.file_id
WHERE f.feed = 'user_order_log'
QUALIFY NOT list_contains(f.header, 'uniq_id')
     OR row_number() OVER (PARTITION BY l.file_id, l.uniq_id ORDER BY l.line_no) = 1
