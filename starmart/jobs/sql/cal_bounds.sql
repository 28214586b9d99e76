WITH @observed_dates@
SELECT d AS date_actual,
       CAST(date_trunc('week', d) AS DATE) AS first_day_of_week,
       CAST(date_trunc('week', d) AS DATE) + 6 AS last_day_of_week,
       CAST(date_trunc('month', d) AS DATE) AS first_day_of_month,
       last_day(d) AS last_day_of_month,
       CAST(date_trunc('quarter', d) AS DATE) AS first_day_of_quarter,
       CAST(date_trunc('quarter', d) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS last_day_of_quarter,
       CAST(date_trunc('year', d) AS DATE) AS first_day_of_year,
       make_date(year(d), 12, 31) AS last_day_of_year
FROM observed
