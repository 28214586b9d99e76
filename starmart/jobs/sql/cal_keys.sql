WITH @observed_dates@
SELECT d AS date_actual, CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INT) AS date_id,
       CAST(epoch(d) AS BIGINT) AS epoch
FROM observed
