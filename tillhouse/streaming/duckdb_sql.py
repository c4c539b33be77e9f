"""DuckDB reference queries for the streams' expected output once all input has been processed."""

from tillhouse.plans.duckdb_sql import CLEAN_SALES, FLAGGED_SALES, LATEST_CORRECTIONS

MONTHLY_BRONZE = """
    SELECT *, strftime(received_ts AT TIME ZONE 'UTC', '%Y-%m') AS received_month FROM raw_sales
"""

CUSTOMER_VISITS = f"""
    WITH sale AS (
        SELECT *, coalesce(sale_ts > lag(sale_ts) OVER w + INTERVAL 30 MINUTES, true) AS opens
        FROM ({CLEAN_SALES}) WHERE sale_ts IS NOT NULL
        WINDOW w AS (PARTITION BY customer_email, store_id ORDER BY sale_ts)),
    numbered AS (
        SELECT *, sum(opens::INT) OVER (PARTITION BY customer_email, store_id ORDER BY sale_ts)
                  AS visit
        FROM sale)
    SELECT customer_email, store_id, min(sale_ts) AS first_ts, max(sale_ts) AS last_ts,
           count(*) AS sale_count, sum(quantity)::BIGINT AS units
    FROM numbered GROUP BY customer_email, store_id, visit
"""

SLIDING_QUALITY = f"""
    WITH placed AS (
        SELECT *, to_timestamp((floor(epoch(received_ts) / 21600) - unnest([0, 1, 2, 3])) * 21600)
                  AS window_start
        FROM ({FLAGGED_SALES}))
    SELECT window_start, count(*) AS row_count,
           count(*) FILTER (bad_quantity) AS bad_quantity, count(*) FILTER (bad_price) AS bad_price,
           count(*) FILTER (missing_email) AS missing_email,
           count(*) FILTER (unknown_store) AS unknown_store,
           count(*) FILTER (bad_quantity OR bad_price OR missing_email OR unknown_store)
               AS bad_rows,
           4 * bad_rows > row_count AS alert
    FROM placed GROUP BY window_start
"""

LATEST_SALE_STATES = f"""
    WITH winner AS ({LATEST_CORRECTIONS})
    SELECT sale_id, correction_id, changed_ts, true AS deleted
    FROM winner WHERE change_type = 'delete'
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_type), false AS deleted FROM winner WHERE change_type = 'upsert'
"""

QUICK_VOIDS = """
    SELECT DISTINCT correction_id, sale_id, sale.store_id, sale.sale_ts, changed_ts,
           (epoch_us(changed_ts) - epoch_us(sale.sale_ts)) // 1000000 AS delay_s
    FROM sale_corrections JOIN raw_sales sale USING (sale_id)
    WHERE change_type = 'delete'
      AND changed_ts BETWEEN sale.sale_ts AND sale.sale_ts + INTERVAL 24 HOURS
"""
