-- uses: payments
WITH period AS (SELECT min(report_date) AS first_day, max(report_date) AS last_day FROM payments)
SELECT first_day + step::INT AS date_day,
       year(date_day)::INT AS year,
       month(date_day)::INT AS month,
       day(date_day)::INT AS day_of_month,
       dayofweek(date_day)::INT AS day_of_week_num,
       dayname(date_day) AS day_of_week_name,
       monthname(date_day) AS month_name,
       isodow(date_day) > 5 AS is_weekend
FROM (SELECT first_day, unnest(range(last_day - first_day + 1)) AS step FROM period)
