SELECT app_id, path, file_bytes, 0::BIGINT AS block_start, file_bytes AS block_length, line AS value
FROM text_lines
WHERE kind = 'container' AND contains(line, 'ERROR')
