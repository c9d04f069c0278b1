"""Readers for the lender's tables and feeds, and atomic writers for job outputs."""
