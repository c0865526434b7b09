"""Jobs that process the source tariff catalog before any calendar is applied."""
