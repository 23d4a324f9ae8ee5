-- The first day of every month of the billing calendar.
SELECT first_day::DATE AS month_start
FROM generate_series(DATE '2010-01-01', DATE '2023-09-01', INTERVAL 1 MONTH) AS months(first_day)
