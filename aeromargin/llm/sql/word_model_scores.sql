-- Each document's log10 probability under add-0.1 word counts of the documents that are not held
-- out. The table held_out_ids lists the others.
WITH tokens AS (
    SELECT
        doc_id,
        unnest(list_append(
            regexp_extract_all(
                translate(
                    coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
                ),
                '[^\x20\x09-\x0D]+'
            ),
            ' '
        )) AS token
    FROM documents
),
counts AS (
    SELECT token, count(*) AS uses FROM tokens ANTI JOIN held_out_ids USING (doc_id) GROUP BY token
)
SELECT
    doc_id,
    count(*) AS n_tokens,
    count(uses) AS n_known,
    (SELECT coalesce(sum(uses), 0)::BIGINT FROM counts) AS train_tokens,
    sum(log10(
        (coalesce(uses, 0) + 0.1)
        / (SELECT coalesce(sum(uses), 0) + 0.1 * (count(*) + 1) FROM counts)
    )) AS base_score
FROM tokens
LEFT JOIN counts USING (token)
GROUP BY doc_id
