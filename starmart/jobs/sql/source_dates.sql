WITH @staged_lines@
SELECT CAST(date_time AS DATE) AS fact_date FROM staged_orders
UNION
SELECT CAST(date_time AS DATE) FROM staged_activity
UNION
SELECT date_id FROM staged_research
