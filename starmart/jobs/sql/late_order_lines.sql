WITH @staged_lines@
SELECT batch_date,
       CAST(count(*) FILTER (WHERE CAST(date_time AS DATE) < batch_date) AS BIGINT) AS lines_early,
       CAST(count(*) FILTER (WHERE CAST(date_time AS DATE) = batch_date) AS BIGINT) AS lines_on_time,
       CAST(count(*) FILTER (WHERE CAST(date_time AS DATE) > batch_date) AS BIGINT) AS lines_ahead,
       CAST(count(*) FILTER (WHERE date_time IS NULL) AS BIGINT) AS lines_no_time,
       CAST(max(batch_date - CAST(date_time AS DATE)) FILTER (WHERE CAST(date_time AS DATE) < batch_date) AS INT) AS max_days_late
FROM staged_orders WHERE kind = 'increment'
GROUP BY batch_date
