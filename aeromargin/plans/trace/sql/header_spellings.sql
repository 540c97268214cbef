-- The distinct column names of each feed.
SELECT feed, raw_name, clean_name, count(*) AS occurrences FROM extract_headers GROUP BY ALL
