-- Per version, the days that fit a timeband's weekday, and whether they fit its dates: by the usual
-- rule, by the older rule without wrapping seasons, and by the state's own daylight saving.
SELECT version_flag, code AS timeband, state, holiday_flag, cal_date, in_tariff_year,
       coalesce(date_from IN ('Any', 'AEST-DST ' || dst_flag) OR in_season, false) AS fits,
       coalesce(date_from IN ('Any', 'AEST-DST ' || dst_flag) OR in_plain_season, false)
           AS fits_legacy,
       coalesce(date_from IN ('Any', 'AEST-DST ' || own_dst_flag) OR in_season, false)
           AS fits_own_dst
FROM (
    SELECT *,
           date_from NOT IN ('Any', 'AEST-DST ON', 'AEST-DST OFF')
               AND date_to IS NOT NULL AS seasonal,
           seasonal AND month_day BETWEEN date_from AND date_to AS in_plain_season,
           CASE WHEN date_from < date_to THEN in_plain_season
                ELSE seasonal AND (month_day >= date_from OR month_day <= date_to) END AS in_season,
           is_weekend OR (holiday_flag AND is_holiday) AS is_rest_day
    FROM timebands, state_days, (VALUES (true), (false)) flags (holiday_flag)
    WHERE row_state = 'Active'
)
WHERE CASE weekday WHEN 'Anyday' THEN true WHEN 'Weekday' THEN NOT is_rest_day ELSE is_rest_day END
