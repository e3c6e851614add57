"""Point-in-time features for each loan and its borrower as of each month start."""
