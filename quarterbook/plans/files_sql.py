"""DuckDB reference queries for the file jobs that do not parse file contents."""

from quarterbook.plans.common_sql import extract_period

_NAMED_FILES_CTE = f"""named AS (
    SELECT *, string_split(file_path, '/')[-1] AS base_name, {extract_period("base_name")} FROM landed_files)"""

FILE_ROUTING = f"""WITH {_NAMED_FILES_CTE}
SELECT file_id, base_name, base_name ILIKE '%cadop%' AS is_registry, file_path LIKE '%.zip' AS is_ledger,
       ano, trimestre, octet_length(file_bytes) AS size_bytes
FROM named"""

REPUBLISHED_ARCHIVE_PICK = f"""WITH {_NAMED_FILES_CTE}
SELECT file_id, portal, ano, trimestre, (row_number() OVER editions)::INT AS edition,
       last(file_id) OVER editions AS latest_file_id, file_id = latest_file_id AS is_latest,
       (file_bytes = lag(file_bytes) OVER editions) IS TRUE AS same_as_previous
FROM named WHERE file_path LIKE '%.zip' AND ano IS NOT NULL AND trimestre IS NOT NULL
WINDOW editions AS (PARTITION BY portal, ano, trimestre ORDER BY modified_at, file_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""
