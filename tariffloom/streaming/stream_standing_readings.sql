SELECT nmi, suffix, read_date, period_no, reading_id, kwh, quality, received_at FROM latest_readings
