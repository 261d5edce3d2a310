-- The fields of the lines that reach bronze.
SELECT table_name, f FROM $validated_lines WHERE reason IS NULL AND NOT file_refused
