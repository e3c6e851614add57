-- The number that remains once all but digits, points and minus signs are dropped.
list_filter([TRY_CAST(regexp_replace($value, '[^0-9.-]', '', 'g') AS DOUBLE)], lambda number: isfinite(number))[1]
