-- The tariffs of the active catalog.
SELECT * FROM tariff_versions WHERE version_flag = 'Active'
