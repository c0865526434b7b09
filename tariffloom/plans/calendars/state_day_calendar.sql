SELECT state, cal_date, year(cal_date)::INTEGER AS cal_year, strftime(cal_date, '%m') AS month_no,
       month_day, dayname(cal_date) AS day_name, is_weekend, is_holiday, dst_flag
FROM state_days WHERE in_tariff_year AND state IN (SELECT state FROM current_patches)
