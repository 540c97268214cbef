-- Every delivered file with its header's width and, if it is refused, the reason.
SELECT
    file_id, feed, width,
    CASE
        WHEN coalesce(feed, '') NOT IN ('traffic', 'fuel', 'costs', 'tickets') THEN 'unknown_feed'
        WHEN width IS NULL THEN 'no_header'
        WHEN file_id IN (SELECT file_id FROM extract_field_aliases WHERE NOT resolved)
            OR file_id IN (SELECT file_id FROM cost_column_discovery WHERE found_by = 'missing')
        THEN 'missing_column'
    END AS refusal
FROM extract_files
LEFT JOIN (SELECT file_id, count(*) AS width FROM extract_headers GROUP BY ALL) USING (file_id)
