SELECT received_at::DATE AS received_date, verdict,
       count(*) AS row_count, count(DISTINCT reading_id) AS readings
FROM judged_readings GROUP BY ALL
