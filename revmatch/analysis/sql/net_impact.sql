-- uses: payment_errors
SELECT ifnull(sum(overcount), 0)::DOUBLE AS client_overcount,
       ifnull(sum(undercount), 0)::DOUBLE AS server_undercount,
       ifnull(sum(undercount - overcount), 0)::DOUBLE AS net_server_surplus
FROM payment_errors
