WITH spec AS (
    SELECT * FROM (VALUES
        ('user_order_log', ['date_time', 'city_id', 'city_name', 'customer_id', 'first_name', 'last_name',
                            'item_id', 'item_name', 'quantity', 'payment_amount'], []::VARCHAR[]),
        ('user_activity_log', ['date_time'], ['action_id', 'customer_id', 'quantity']),
        ('customer_research', ['date_id'], ['category_id', 'geo_id', 'sales_qty', 'sales_amt'])
    ) AS t(feed, required, extra)
),
checked AS (
    SELECT f.file_id, f.feed,
           list_sort(list_filter(s.required, lambda c: NOT list_contains(f.header, c))) AS missing,
           list_sort(list_distinct(list_filter(f.header, lambda c: NOT list_contains(
               list_concat(s.required, ['id', 'uniq_id', 'status'], s.extra), c)))) AS unknown,
           list_contains(f.header, 'uniq_id') AS has_uniq_id,
           list_contains(f.header, 'status') AS has_status
    FROM feed_files f JOIN spec s ON s.feed = f.feed
)
SELECT file_id, feed, missing, unknown, has_uniq_id, has_status, len(missing) = 0 AS valid FROM checked
