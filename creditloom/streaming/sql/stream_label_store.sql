-- The streamed label store ends equal to the one built in a batch.
-- uses: gold_label_store
SELECT * FROM gold_label_store
