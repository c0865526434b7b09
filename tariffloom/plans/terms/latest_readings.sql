-- The standing reading of each meter and half hour.
SELECT * FROM valid_readings
QUALIFY row_number() OVER (PARTITION BY nmi, suffix, read_date, period_no
                           ORDER BY received_at DESC, reading_id DESC) = 1
