-- All attribute rows with ids, ages and dates read, but nothing replaced.
SELECT
    @trimmed(customer_id) AS customer_id, @loose_number(age) AS age, @trimmed(occupation) AS occupation,
    @read_date(snapshot_date) AS snapshot_date
FROM customer_attributes
