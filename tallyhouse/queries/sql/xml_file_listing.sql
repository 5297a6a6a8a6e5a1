SELECT file_path AS file_name, strlen(xml_text) AS size_bytes
FROM xml_files WHERE file_path LIKE '%.xml' AND file_path NOT LIKE '%/%'
