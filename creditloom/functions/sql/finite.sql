-- Null for NaN and the infinities.
CASE WHEN isfinite($value::DOUBLE) THEN $value::DOUBLE END
