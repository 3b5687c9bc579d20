-- One row per day from 2020-01-01 to 2030-12-31 with the calendar's columns.
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
       CAST(d AS DATE) AS full_date,
       CAST(year(d) AS INTEGER) AS year,
       CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month,
       rpad(monthname(d), 9, ' ') AS month_name,
       CAST(weekofyear(d) AS INTEGER) AS week,
       CAST(day(d) AS INTEGER) AS day_of_month,
       CAST(dayofweek(d) AS INTEGER) AS day_of_week,
       rpad(dayname(d), 9, ' ') AS day_name,
       dayofweek(d) IN (0, 6) AS is_weekend,
       true AS is_trading_day
FROM (SELECT unnest(generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY)) AS d)
