WITH @observed_dates@
SELECT d AS date_actual, CAST(month(d) AS INT) AS month_actual, monthname(d) AS month_name,
       strftime(d, '%b') AS month_name_abbreviated, CAST(quarter(d) AS INT) AS quarter_actual,
       ['First', 'Second', 'Third', 'Fourth'][quarter(d)] AS quarter_name,
       CAST(year(d) AS INT) AS year_actual
FROM observed
