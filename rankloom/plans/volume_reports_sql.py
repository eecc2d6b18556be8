"""Expected-result SQL (DuckDB dialect) for the volume-folder reports that need no decompression."""

VOLUME_FILES_SKIPPED_SQL = """
WITH named AS (SELECT path, length, regexp_extract(path, '[^/]*$') AS name FROM volume_files)
SELECT path,
       CASE WHEN regexp_matches(name, '^[_.]') THEN 'hidden'
            WHEN length = 0 THEN 'empty'
            WHEN NOT regexp_matches(name, '\\.txt(\\.gz)?$') THEN 'not_text' END AS reason
FROM named
WHERE regexp_matches(name, '^[_.]') OR length = 0 OR NOT regexp_matches(name, '\\.txt(\\.gz)?$')
"""

DUPLICATE_VOLUME_FILES_SQL = """
SELECT list_sort(list(path))[1] AS first_path, count(*) AS n_files, list_sort(list(path)) AS paths,
       any_value(length) AS length
FROM volume_files WHERE length > 0
GROUP BY content HAVING count(*) > 1
"""

READ_WHOLE_FILES_SQL = """
SELECT path, length, content FROM volume_files
WHERE length > 0 AND NOT regexp_matches(regexp_extract(path, '[^/]*$'), '^[_.]')
"""
