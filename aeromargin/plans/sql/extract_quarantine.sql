-- Refused files as line 0, and refused lines.
SELECT file_id, 0 AS line_no, feed, refusal AS reason, NULL::VARCHAR AS line_text
FROM file_verdicts
WHERE refusal IS NOT NULL
UNION ALL
SELECT file_id, line_no, feed, reason, line_text FROM line_verdicts WHERE reason IS NOT NULL
