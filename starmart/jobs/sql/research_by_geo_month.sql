WITH @staged_lines@
SELECT geo_id, CAST(date_trunc('month', date_id) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(sales_qty) AS BIGINT) AS sales_qty,
       CAST(sum(sales_amt) AS DECIMAL(24,2)) AS sales_amt
FROM staged_research
WHERE date_id IS NOT NULL
GROUP BY 1, 2
