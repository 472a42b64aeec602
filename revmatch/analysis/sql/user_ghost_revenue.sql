-- uses: payment_errors
SELECT user_id,
       sum(if(status = 'completed', amount - undercount, 0))::DOUBLE AS server_confirmed,
       sum(amount - delta)::DOUBLE AS client_declared,
       sum(undercount)::DOUBLE AS ghost_revenue
FROM payment_errors
GROUP BY ALL
