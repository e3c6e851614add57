-- The id and date of every row of the three customer tables.
-- uses: typed_attributes, typed_financials, typed_clicks
SELECT 'attributes' AS source, customer_id, snapshot_date AS row_date FROM typed_attributes
UNION ALL SELECT 'financials', customer_id, snapshot_date FROM typed_financials
UNION ALL SELECT 'clickstream', customer_id, snapshot_date FROM typed_clicks
