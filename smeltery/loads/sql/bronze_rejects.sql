SELECT file_path, line_no, reason, column_name, line_text, file_refused
FROM $validated_lines
WHERE reason IS NOT NULL
