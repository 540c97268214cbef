-- The number of files per field and source column.
SELECT feed, field_name, source_column, count(*) AS files
FROM extract_field_aliases
JOIN extract_files USING (file_id)
GROUP BY ALL
