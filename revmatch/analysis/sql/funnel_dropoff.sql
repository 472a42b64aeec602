-- uses: fct_user_journey
WITH staged AS (
    SELECT *, CASE WHEN NOT had_page_view THEN 0 WHEN NOT had_add_to_cart THEN 1
                   WHEN NOT had_purchase_intent THEN 2 WHEN NOT had_conversion THEN 3
                   ELSE 4 END AS depth
    FROM fct_user_journey
)
SELECT primary_channel_type, count(*) AS user_days,
       count(*) FILTER (depth >= 1) AS viewed, count(*) FILTER (depth >= 2) AS carted,
       count(*) FILTER (depth >= 3) AS intended, count(*) FILTER (depth = 4) AS converted,
       count(*) FILTER (had_conversion AND depth < 4) AS off_funnel_conversions,
       converted / nullif(viewed, 0) AS conversion_rate
FROM staged
GROUP BY primary_channel_type
