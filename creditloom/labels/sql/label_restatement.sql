-- The labels that differ between the ledger as exported and as corrected.
-- uses: gold_label_store, ledger_upsert, month_starts
WITH corrected AS (
    SELECT loan_id, month_start AS snapshot_date, max(if(
        (installment_num = tenure AND balance > 0)
        OR (post_date > month_start AND post_date <= month_start + INTERVAL 6 MONTH AND overdue_amt > 0), 1, 0
    )) AS new_label
    FROM ledger_upsert JOIN month_starts
        ON installment_num = tenure OR (post_date > month_start AND post_date <= month_start + INTERVAL 6 MONTH)
    WHERE loan_id IS NOT NULL
    GROUP BY ALL
)
SELECT loan_id, snapshot_date, label_default AS old_label, new_label
FROM gold_label_store FULL JOIN corrected USING (loan_id, snapshot_date)
WHERE label_default IS DISTINCT FROM new_label
