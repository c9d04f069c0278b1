"""Jobs that load, validate and maintain the loan book."""
