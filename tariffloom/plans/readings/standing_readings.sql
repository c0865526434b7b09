SELECT nmi, suffix, read_date, period_no, reading_id, kwh, kvarh, quality, received_at,
       versions, contract
FROM latest_readings
JOIN (SELECT nmi, suffix, start_at, count(DISTINCT reading_id) AS versions
      FROM valid_readings GROUP BY ALL) USING (nmi, suffix, start_at)
LEFT JOIN (SELECT reading_id, contract FROM owned_readings) USING (reading_id)
