-- What each bin adds to the PSI of a list of shares against "expected_shares".
list_transform($value, lambda share, bin_no: (share - expected_shares[bin_no]) * ln(share / expected_shares[bin_no]))
