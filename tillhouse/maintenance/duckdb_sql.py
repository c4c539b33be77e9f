"""DuckDB reference queries for the maintenance jobs' output, excluding runtime measurements."""

FOLDER_USAGE = """
    WITH placed AS (
        SELECT *, unnest(range(len(string_split(object_key, '/')))) AS depth FROM lake_objects)
    SELECT if(depth = 0, '', array_to_string(string_split(object_key, '/')[:depth], '/') || '/')
               AS folder,
           depth::INT AS depth, count(*) AS object_count, sum(size_bytes)::BIGINT AS size_bytes,
           count(*) FILTER (object_key LIKE '%.parquet') AS parquet_files,
           count(*) FILTER (object_key LIKE '%.orc') AS orc_files,
           sum(if(object_key LIKE '%.parquet' OR object_key LIKE '%.orc', size_bytes, 0)) / 1e6
               AS data_mb,
           max(modified_ts) AS last_modified
    FROM placed GROUP BY ALL
"""

_FILES = """
    SELECT table_name, file_path, max(file_size_in_bytes) AS size, max(record_count) AS records
    FROM table_files GROUP BY ALL
"""

TABLE_INVENTORY = f"""
    SELECT table_name, count(*) AS file_count, sum(records)::BIGINT AS record_count,
           sum(size)::BIGINT AS size_bytes, round(size_bytes * 0.000000001, 4)::DOUBLE AS size_gb,
           max(size) AS largest_file_bytes, count(*) FILTER (size < 33554432) AS small_files
    FROM ({_FILES}) GROUP BY table_name
"""

COMPACTION_BATCHES = f"""
    WITH small AS (
        SELECT *, regexp_extract(file_path, '(?s)^.*/') AS folder
        FROM ({_FILES}) WHERE size < 33554432),
    batched AS (
        SELECT *, (sum(size) OVER (PARTITION BY table_name, folder ORDER BY file_path) - size)
                  // 134217728 AS batch
        FROM small)
    SELECT table_name, folder, batch::BIGINT AS batch, count(*) AS file_count,
           sum(size)::BIGINT AS size_bytes,
           min(file_path) AS first_path, max(file_path) AS last_path
    FROM batched GROUP BY ALL HAVING count(*) >= 2
"""

FILE_FINDINGS = """
    WITH catalogued AS (
        SELECT regexp_replace(file_path, '^[^:/]+://[^/]*/', '') AS object_key, * FROM table_files)
    SELECT object_key, if(size_bytes IS NULL, 'missing', 'size_mismatch') AS finding,
           size_bytes AS listed_bytes, max(file_size_in_bytes) AS catalog_bytes,
           count(DISTINCT table_name) AS table_count
    FROM catalogued LEFT JOIN lake_objects USING (object_key)
    GROUP BY object_key, size_bytes HAVING bool_or(size_bytes IS DISTINCT FROM file_size_in_bytes)
    UNION ALL
    SELECT object_key, 'orphan', size_bytes, NULL, 0
    FROM lake_objects ANTI JOIN catalogued USING (object_key)
    WHERE (object_key LIKE 'tables/%.parquet' OR object_key LIKE 'tables/%.orc')
      AND modified_ts < (SELECT max(modified_ts) FROM lake_objects) - INTERVAL 72 HOURS
"""

CATALOG_TABLES = """
    SELECT 'inventory_bronze' AS schema_name, 'raw_sales' AS table_name, count(*) AS row_count,
           9 AS column_count FROM raw_sales
    UNION ALL SELECT 'inventory_bronze', 'stores', count(*), 4 FROM stores
    UNION ALL SELECT 'inventory_facts', 'store_sales', count(*), 23 FROM store_sales
    UNION ALL SELECT 'inventory_facts', 'store_orders', count(*), 8 FROM store_orders
    UNION ALL SELECT 'inventory_gold', NULL, NULL, NULL
"""

TIER_CONTENTS = """
    WITH aged AS (
        SELECT (sale_ts AT TIME ZONE 'UTC')::DATE AS sale_date,
               (max(received_ts) OVER () AT TIME ZONE 'UTC')::DATE - sale_date AS age
        FROM raw_sales)
    SELECT CASE WHEN age < 30 THEN 'hot' WHEN age < 180 THEN 'warm' ELSE 'cold' END AS tier,
           CASE WHEN age < 30 THEN 'snappy' WHEN age < 180 THEN 'zstd' ELSE 'gzip' END AS codec,
           count(*) AS row_count, min(sale_date) AS first_day, max(sale_date) AS last_day
    FROM aged GROUP BY ALL
"""
