SELECT * FROM {file_lines}
