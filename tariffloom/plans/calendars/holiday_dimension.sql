SELECT cal_date, state, 1 AS ph_flag FROM state_holidays
