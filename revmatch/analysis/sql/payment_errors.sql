-- What each payment adds to the client's overcount and undercount.
-- uses: matched_payments
SELECT *,
       if(status = 'failed', ifnull(intent_value, 0), 0) AS overcount,
       if(status = 'completed' AND ext_id IS NULL, amount, 0) AS undercount
FROM matched_payments
