-- Per version, the hours of a day that a timeband covers.
SELECT version_flag, code AS timeband, cal_hour::INTEGER AS cal_hour
FROM (
    SELECT *,
           CASE WHEN time_from SIMILAR TO '[0-9]{1,2}' THEN time_from::INTEGER END AS first_hour,
           CASE WHEN time_to SIMILAR TO '[0-9]{1,2}' THEN time_to::INTEGER END AS last_hour
    FROM timebands WHERE row_state = 'Active'
), range(24) hours (cal_hour)
WHERE CASE WHEN 'Any' IN (time_from, time_to) THEN true
           WHEN first_hour <= last_hour THEN cal_hour BETWEEN first_hour AND last_hour
           WHEN first_hour > last_hour THEN cal_hour >= first_hour OR cal_hour <= last_hour END
