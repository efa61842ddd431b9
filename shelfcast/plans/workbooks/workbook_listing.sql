SELECT
    path,
    CASE
        WHEN contains(path, '/') THEN 'subfolder'
        WHEN ends_with(path, '.xlsx') THEN 'selected'
        ELSE 'other_suffix'
    END AS verdict,
    octet_length(content) AS n_bytes,
    sha256(content) AS sha256,
    nullif(first_value(path) OVER (PARTITION BY content ORDER BY modified_at, path), path) AS copy_of
FROM workbook_files
