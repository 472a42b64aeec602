-- uses: dim_dates, payments
WITH daily AS (
    SELECT date_day, is_weekend,
           sum(if(status = 'completed', amount, 0)) AS settled,
           sum(if(status = 'completed' AND ext_id IS NULL, amount, 0)) AS unlinked
    FROM dim_dates LEFT JOIN payments ON report_date = date_day
    GROUP BY ALL
)
SELECT date_day, is_weekend, settled::DOUBLE AS revenue, unlinked::DOUBLE AS unattributed_revenue,
       unattributed_revenue / nullif(revenue, 0) AS unattributed_share,
       (SELECT sum(settled) FROM daily WHERE d.date_day - date_day BETWEEN 0 AND 6)::DOUBLE
           AS trailing_week_revenue,
       (settled - (SELECT settled FROM daily WHERE d.date_day - date_day = 7))::DOUBLE
           AS week_change
FROM daily d
