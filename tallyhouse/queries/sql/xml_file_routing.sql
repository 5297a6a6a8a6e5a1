SELECT file_path AS file_name, row_number() OVER (ORDER BY file_path) AS file_no,
       strlen(xml_text) AS size_bytes, contains(file_path, 'pharmaReps') AS feeds_reps,
       NOT feeds_reps AS feeds_dimensions, contains(file_path, 'pharmaSalesTxn') AS feeds_sales
FROM xml_files WHERE file_path LIKE '%.xml' AND file_path NOT LIKE '%/%'
