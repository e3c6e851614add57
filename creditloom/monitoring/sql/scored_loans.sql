-- Every row of the past scores, with null for NaN and with its label if it has one.
SELECT loan_id, snapshot_date, @finite(pd_score) AS pd_score, label_default
FROM past_scores LEFT JOIN loan_outcomes USING (loan_id, snapshot_date)
