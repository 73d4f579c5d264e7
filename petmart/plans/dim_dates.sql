-- on staged sales
-- Calendar attributes of every observed sale date (ISO week numbers).
SELECT DISTINCT CAST(strftime(sale_date, '%Y%m%d') AS INTEGER) AS date_key,
       sale_date AS full_date,
       CAST(year(sale_date) AS INTEGER) AS calendar_year,
       CAST(quarter(sale_date) AS INTEGER) AS calendar_quarter,
       CAST(month(sale_date) AS INTEGER) AS calendar_month,
       monthname(sale_date) AS month_name,
       CAST(weekofyear(sale_date) AS INTEGER) AS week_of_year,
       CAST(day(sale_date) AS INTEGER) AS day_of_month
FROM staged
WHERE sale_date IS NOT NULL
