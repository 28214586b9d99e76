WITH @observed_dates@
SELECT d AS date_actual,
       CASE WHEN day(d) BETWEEN 11 AND 13 THEN 'th'
            WHEN day(d) % 10 = 1 THEN 'st' WHEN day(d) % 10 = 2 THEN 'nd'
            WHEN day(d) % 10 = 3 THEN 'rd' ELSE 'th' END AS day_suffix,
       dayname(d) AS day_name, CAST(isodow(d) AS INT) AS day_of_week,
       CAST(day(d) AS INT) AS day_of_month,
       CAST(d - CAST(date_trunc('quarter', d) AS DATE) + 1 AS INT) AS day_of_quarter,
       CAST(dayofyear(d) AS INT) AS day_of_year
FROM observed
