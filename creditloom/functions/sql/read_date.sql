-- The date in any accepted spelling, or null.
list_transform([@trimmed($value)], lambda spelled: CASE
    WHEN regexp_full_match(spelled, '\d\d?/\d\d?/\d\d') THEN try_strptime(spelled, '%m/%d/%y')
    WHEN regexp_full_match(spelled, '\d\d?/\d\d?/\d{4}') THEN try_strptime(spelled, '%m/%d/%Y')
    WHEN regexp_full_match(spelled, '\d{4}-\d\d-\d\d') THEN try_strptime(spelled, '%Y-%m-%d')
    WHEN regexp_full_match(spelled, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') THEN try_strptime(spelled, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(spelled, '\d\d?-[A-Za-z]{3}-\d\d') THEN try_strptime(spelled, '%d-%b-%y')
END)[1]::DATE
