-- uses: stg_server_logs
SELECT status, count(*) AS payments FROM stg_server_logs GROUP BY ALL
