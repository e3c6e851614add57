-- The unquoted fields of a CSV line, or null if its quoting is broken.
CASE WHEN regexp_full_match($value, '("([^"]|"")*"|[^,"]*)(,("([^"]|"")*"|[^,"]*))*') THEN list_transform(
    regexp_extract_all($value || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
    lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
) END
