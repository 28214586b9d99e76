SELECT l.file_id, l.line_no, f.batch_date, l.date_id, l.category_id, l.geo_id, l.sales_qty,
       l.sales_amt, 'shipped' AS status
FROM research_rows l JOIN feed_files f ON f.file_id = l.file_id
WHERE f.feed = 'customer_research'
