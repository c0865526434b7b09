SELECT row_number() OVER (ORDER BY received_at DESC, reading_id DESC)::INTEGER AS row_no,
       reading_id, nmi, suffix, read_date, period_no, kwh, quality, received_at
FROM (SELECT DISTINCT * FROM meter_readings)
QUALIFY row_no <= 10
