-- Every listed file with its folder, day and readable size.
SELECT run_id, string_split(dir_path, '/')[-2] AS folder, file_name, size_bytes,
    strftime(modified_at, '%d/%m/%Y') AS modified_day,
    CASE WHEN kib * 0.000976563 > 1 THEN printf('%.2f MiB', kib * 0.000976563)
        ELSE printf('%.2f KiB', round_even(kib * 100, 0) / 100) END AS size_label
FROM (SELECT *, coalesce(size_bytes, 0) / 1024 AS kib FROM landing_files)
WHERE file_name IS NOT NULL
