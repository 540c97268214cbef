-- Every cell of every well-quoted line, and every other line whole.
SELECT file_id, line_no, column_no, cell, false AS badly_quoted FROM file_cells
UNION ALL
SELECT file_id, line_no, 0, line_text, true FROM file_lines WHERE cells IS NULL
