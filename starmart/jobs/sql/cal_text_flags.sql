WITH @observed_dates@
SELECT d AS date_actual, strftime(d, '%m%Y') AS mmyyyy, strftime(d, '%m%d%Y') AS mmddyyyy,
       isodow(d) IN (6, 7) AS weekend_indr
FROM observed
