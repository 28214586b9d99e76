-- Staged lines of the three feeds: latest delivery per (feed, batch_date, shard),
-- first line per uniq_id within a file whose header has it (nulls as one value),
-- status 'shipped' where the header lacks the column.
files AS (
    SELECT file_id, feed, kind, batch_date, shard, delivery,
           list_contains(header, 'uniq_id') AS has_uniq_id,
           list_contains(header, 'status') AS has_status,
           delivery = max(delivery) OVER (PARTITION BY feed, batch_date, shard) AS is_latest
    FROM feed_files
),
staged_orders AS (
    SELECT f.batch_date, f.shard, f.kind, l.file_id, l.line_no, l.uniq_id, l.date_time,
           l.city_id, l.city_name, l.customer_id, l.first_name, l.last_name,
           l.item_id, l.item_name, l.quantity, l.payment_amount,
           CASE WHEN f.has_status THEN l.status ELSE 'shipped' END AS status
    FROM order_log_rows l JOIN files f ON f.file_id = l.file_id
    WHERE f.feed = 'user_order_log' AND f.is_latest
    QUALIFY NOT f.has_uniq_id
         OR row_number() OVER (PARTITION BY l.file_id, l.uniq_id ORDER BY l.line_no) = 1
),
staged_activity AS (
    SELECT f.batch_date, f.shard, l.file_id, l.line_no, l.uniq_id, l.date_time,
           l.action_id, l.customer_id, l.quantity, 'shipped' AS status
    FROM activity_log_rows l JOIN files f ON f.file_id = l.file_id
    WHERE f.feed = 'user_activity_log' AND f.is_latest
    QUALIFY NOT f.has_uniq_id
         OR row_number() OVER (PARTITION BY l.file_id, l.uniq_id ORDER BY l.line_no) = 1
),
staged_research AS (
    SELECT f.batch_date, f.shard, l.file_id, l.line_no, l.date_id, l.category_id, l.geo_id,
           l.sales_qty, l.sales_amt, 'shipped' AS status
    FROM research_rows l JOIN files f ON f.file_id = l.file_id
    WHERE f.feed = 'customer_research' AND f.is_latest
)
