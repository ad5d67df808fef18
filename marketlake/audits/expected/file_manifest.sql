SELECT file_name AS filename, size_bytes, len(records) AS row_count FROM csv_files
