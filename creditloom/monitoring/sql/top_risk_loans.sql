-- Each month's hundred open loans with the most balance at risk.
-- uses: scored_loans
SELECT
    snapshot_date,
    row_number() OVER (PARTITION BY snapshot_date ORDER BY pd_score * balance DESC, loan_id)::INTEGER AS risk_rank,
    loan_id, customer_id, pd_score, balance, pd_score * balance AS balance_at_risk
FROM scored_loans JOIN loan_profiles USING (loan_id, snapshot_date)
WHERE pd_score IS NOT NULL AND @finite(balance) > 0
QUALIFY risk_rank <= 100
