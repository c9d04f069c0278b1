"""Jobs that score applicants with a saved scorecard and audit the resulting decisions."""
