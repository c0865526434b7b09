"""Jobs that process the portfolio of contracts and meter registers."""
