-- The bytes of each text: the pieces of its tokens, joined in their order. Pieces are kept as hex text.
SELECT text_no, count(*) AS known_tokens, unhex(string_agg(piece, '' ORDER BY place)) AS decoded
FROM text_tokens
JOIN pieces USING (token)
GROUP BY text_no
