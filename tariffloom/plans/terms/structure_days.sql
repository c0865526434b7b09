-- Per version, the structure rows of tariffs with a patch, against the days of their timebands.
SELECT s.*, p.state_code AS state, p.fuel_code,
       d.cal_date, d.in_tariff_year, d.fits, d.fits_legacy, d.fits_own_dst
FROM structure_rows s
JOIN patches p ON p.code = s.patch AND p.version_flag = s.version_flag AND p.row_state = 'Active'
JOIN timeband_days d
  ON d.version_flag = s.version_flag AND d.timeband = s.timeband
 AND d.holiday_flag = s.holiday_flag AND d.state IS NOT DISTINCT FROM p.state_code
