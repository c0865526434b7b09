-- The patches of the active catalog.
SELECT code AS patch, state_code AS state, fuel_code
FROM patches WHERE row_state = 'Active' AND version_flag = 'Active'
