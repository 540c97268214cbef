-- Every cell of every well-quoted line, with its value if it is a number.
SELECT
    *,
    CASE
        WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(cell AS DOUBLE))
        THEN try_cast(cell AS DOUBLE)
    END AS number
FROM (
    SELECT
        file_id, feed, line_no, generate_subscripts(cells, 1)::INT AS column_no,
        unnest(cells) AS cell
    FROM file_lines
)
