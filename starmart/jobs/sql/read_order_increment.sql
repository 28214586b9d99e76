WITH latest AS (
    SELECT * FROM feed_files WHERE feed = 'user_order_log' AND kind = 'increment'
      AND batch_date = DATE '2026-03-07'
    QUALIFY delivery = max(delivery) OVER (PARTITION BY shard)
)
SELECT l.file_id, l.line_no, f.batch_date,
       CASE WHEN list_contains(f.header, 'id') THEN l.id END AS id,
       CASE WHEN list_contains(f.header, 'uniq_id') THEN l.uniq_id END AS uniq_id,
       l.date_time, l.city_id, l.city_name, l.customer_id, l.first_name, l.last_name, l.item_id,
       l.item_name, l.quantity, l.payment_amount,
       CASE WHEN list_contains(f.header, 'status') THEN l.status END AS status
FROM order_log_rows l JOIN latest f ON f.file_id = l.file_id
