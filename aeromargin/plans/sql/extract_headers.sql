-- Every header cell with its normalised name.
SELECT
    file_id, column_no, feed, cell AS raw_name,
    CASE feed
        WHEN 'traffic' THEN upper(regexp_replace(cell, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
        ELSE trim(regexp_replace(upper(cell), '[^A-Z0-9]+', '_', 'g'), '_')
    END AS clean_name
FROM file_cells
WHERE line_no = 1
