-- What became of every delivered file.
SELECT
    file_id, f.feed, coalesce(refusal, 'loaded') AS status,
    count(line_no) - count(reason) AS loaded_lines, count(reason) AS quarantined_lines
FROM file_verdicts f
LEFT JOIN line_verdicts USING (file_id)
GROUP BY file_id, f.feed, refusal
