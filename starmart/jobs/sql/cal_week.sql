WITH @observed_dates@
SELECT d AS date_actual, CAST((day(d) - 1) // 7 + 1 AS INT) AS week_of_month,
       CAST(week(d) AS INT) AS week_of_year,
       CAST(isoyear(d) AS VARCHAR) || '-W' || lpad(CAST(week(d) AS VARCHAR), 2, '0') AS week_of_year_iso
FROM observed
