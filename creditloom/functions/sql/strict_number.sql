-- The trimmed text, if it is a decimal number with optional sign and exponent.
CASE WHEN regexp_full_match(@trimmed($value), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    THEN list_filter([TRY_CAST(@trimmed($value) AS DOUBLE)], lambda number: isfinite(number))[1]
END
