"""Loan portfolio risk reports, built on the same point-in-time ledger logic as the features."""
