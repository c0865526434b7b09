"""Jobs that build and validate the calendar dimensions."""
