-- uses: payments
SELECT ifnull(max(day_total), 1)::DOUBLE AS peak_daily_total
FROM (SELECT sum(amount) AS day_total FROM payments GROUP BY report_date)
