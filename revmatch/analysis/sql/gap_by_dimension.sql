-- uses: payment_errors
SELECT dimension, dimension_value,
       sum(overcount)::DOUBLE AS client_overcount,
       sum(undercount)::DOUBLE AS server_undercount,
       sum(undercount - overcount)::DOUBLE AS net_server_surplus
FROM (
    SELECT unnest(['user', 'day', 'product']) AS dimension,
           unnest([user_id, report_date::VARCHAR, product_id]) AS dimension_value,
           overcount, undercount
    FROM payment_errors
)
GROUP BY ALL
