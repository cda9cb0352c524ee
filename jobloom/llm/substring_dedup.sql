WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, unnest(sequences) AS sequence, generate_subscripts(sequences, 1) AS place
    FROM (
        SELECT doc_id, [array_to_string(words[pos:pos + 34], ' ') FOR pos IN range(1, len(words) - 33)] AS sequences
        FROM texts
    )
),
recurring AS (SELECT doc_id, place, true AS recurs FROM windows QUALIFY count(*) OVER (PARTITION BY sequence) > 1),
judged AS (
    SELECT *, count(recurs) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) > 0 AS removed
    FROM places LEFT JOIN recurring USING (doc_id, place)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
