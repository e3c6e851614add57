"""Training, selection, persistence and scoring of the loan default classifier with MLlib."""
