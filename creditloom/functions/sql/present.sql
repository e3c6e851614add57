-- Null for the texts that exports write for a missing value.
CASE WHEN $value NOT IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'None', 'nan', 'NaN') THEN $value END
