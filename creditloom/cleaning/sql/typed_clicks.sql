-- All visits with ids, signals and dates read.
SELECT
    @trimmed(customer_id) AS customer_id,
    @strict_number(COLUMNS('^fe_')),
    @read_date(snapshot_date) AS snapshot_date
FROM clickstream
