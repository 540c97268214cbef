-- The number of cost files per bucket and chosen column.
SELECT cost_bucket, clean_name, found_by, count(*) AS files FROM cost_column_discovery GROUP BY ALL
