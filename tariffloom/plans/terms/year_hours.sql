-- The hours of the tariff year at which components of the active catalog apply.
SELECT * FROM applying_hours WHERE version_flag = 'Active' AND in_tariff_year
