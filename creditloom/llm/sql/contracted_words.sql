-- Byte-pair encoding of many words at once, with a row for each token of a word.
-- Each step contracts the leftmost pair of the lowest rank in every word; a word without a pair is settled.
-- A row carries its right neighbour's token, so pairs are found without a window or a self-join.
WITH RECURSIVE tokens(word, place, token, next_token, settled) AS (
    SELECT word, place, token, next_token, false
    FROM word_bytes
    UNION ALL
    SELECT
        word,
        CASE WHEN place > pair_place THEN place - 1 ELSE place END,
        CASE WHEN place = pair_place + 1 THEN merged ELSE token END,
        CASE WHEN place = pair_place - 1 THEN merged ELSE next_token END,
        merged IS NULL
    FROM tokens
    LEFT JOIN (
        SELECT word, (best >> 32)::INTEGER AS merged, (best & 4294967295)::INTEGER AS pair_place
        FROM (
            SELECT word, min(merged::BIGINT * 4294967296 + place) AS best
            FROM tokens
            JOIN merges USING (token, next_token)
            GROUP BY word
        )
    ) USING (word)
    WHERE NOT settled AND place IS DISTINCT FROM pair_place
)
SELECT word, token
FROM tokens
WHERE settled
ORDER BY word, place
