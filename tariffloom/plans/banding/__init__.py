"""Jobs that assign metered energy to tariff components."""
