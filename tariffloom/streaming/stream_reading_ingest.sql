SELECT DISTINCT reading_id, nmi, suffix, read_date, period_no, kwh, received_at, verdict
FROM judged_readings
