-- Each document's counts of words, symbols and repetition, and whether it fails the base rules.
WITH worded AS (
    SELECT
        doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(
            string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
        ) AS lines
    FROM documents
),
triples AS (
    SELECT
        doc_id, generate_subscripts(words, 1) AS place,
        unnest(words) AS word_1, unnest(words[2:]) AS word_2, unnest(words[3:]) AS word_3
    FROM worded
),
repeated AS (
    SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
    FROM (
        SELECT doc_id, place + unnest([0, 1, 2]) AS covered
        FROM triples
        WHERE word_3 IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY doc_id, word_1, word_2, word_3) > 1
    )
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated.n_repeat_words, 0) AS n_repeat_words,
    n_words < 50 OR 100 * coalesce(repeated.n_repeat_words, 0) > 50 * n_words AS base_failed
FROM worded
LEFT JOIN repeated USING (doc_id)
