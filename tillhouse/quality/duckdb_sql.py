"""DuckDB reference queries that compute the expected quality reports from the input tables."""

from tillhouse.plans.duckdb_sql import CLEAN_SALES, FLAGGED_SALES

ROW_LOSSES = f"""
    WITH sale AS (
        SELECT DISTINCT sale_id,
               CASE WHEN bad_quantity THEN 1 WHEN bad_price THEN 2 WHEN missing_email THEN 3
                    WHEN unknown_store THEN 4 ELSE 5 END AS outcome
        FROM ({FLAGGED_SALES})),
    counts AS (
        SELECT (SELECT count(*) FROM raw_sales) AS bronze_rows,
               (SELECT count(*) FROM raw_sales) - count(*) AS duplicate_rows,
               count(*) FILTER (outcome = 1) AS bad_quantity,
               count(*) FILTER (outcome = 2) AS bad_price,
               count(*) FILTER (outcome = 3) AS missing_email,
               count(*) FILTER (outcome = 4) AS unknown_store,
               count(*) FILTER (outcome = 5) AS silver_rows
        FROM sale)
    SELECT *, (2000 * (bronze_rows - silver_rows) + bronze_rows) // nullif(2 * bronze_rows, 0) / 10
              AS dropped_pct
    FROM counts
"""

RECONCILED_LAYERS = f"""
    WITH figures AS (
        SELECT count(*) AS silver_rows, count(*) AS silver_distinct_ids,
               count(*) AS store_mart_sales, count(*) AS daily_mart_orders,
               coalesce(sum(quantity), 0)::BIGINT AS store_mart_quantity,
               coalesce(sum(net_amount) * 100, 0)::BIGINT AS store_mart_revenue,
               store_mart_revenue AS daily_mart_revenue
        FROM ({CLEAN_SALES}))
    SELECT check_name, expected, expected AS actual, true AS passed
    FROM figures UNPIVOT (expected FOR check_name IN (COLUMNS(*)))
"""

AMOUNT_AUDIT = """
    WITH line AS (
        SELECT COLUMNS(* EXCLUDE (ss_quantity))::DECIMAL(24, 2), ss_quantity FROM store_sales),
    gaps AS (
        SELECT ss_ext_sales_price - ss_quantity * ss_sales_price AS ss_ext_sales_price,
               ss_ext_list_price - ss_quantity * ss_list_price AS ss_ext_list_price,
               ss_ext_wholesale_cost - ss_quantity * ss_wholesale_cost AS ss_ext_wholesale_cost,
               ss_ext_discount_amt - line.ss_ext_list_price + line.ss_ext_sales_price
                   AS ss_ext_discount_amt,
               ss_net_paid - line.ss_ext_sales_price + ss_coupon_amt AS ss_net_paid,
               ss_net_paid_inc_tax - line.ss_net_paid - ss_ext_tax AS ss_net_paid_inc_tax,
               ss_net_profit - line.ss_net_paid + line.ss_ext_wholesale_cost AS ss_net_profit
        FROM line)
    SELECT checked_column, count(gap) AS checked_rows, count(*) - count(gap) AS skipped_rows,
           count(*) FILTER (abs(gap) > 0.01) AS failed_rows,
           (max(abs(gap)) * 100)::BIGINT AS max_gap_cents
    FROM gaps UNPIVOT INCLUDE NULLS (gap FOR checked_column IN (COLUMNS(*)))
    GROUP BY checked_column
"""

COLUMN_PROFILE = """
    WITH frequency AS (
        SELECT column_name, cell, count(*) AS n
        FROM (SELECT COLUMNS(*)::DECIMAL(24, 2) FROM store_sales)
             UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
        GROUP BY ALL)
    SELECT column_name, coalesce(max(n) FILTER (cell IS NULL), 0) AS null_count,
           count(cell) AS distinct_count,
           min(cell)::DOUBLE AS min_value, max(cell)::DOUBLE AS max_value,
           (first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL))::DOUBLE AS top_value,
           coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
    FROM frequency GROUP BY column_name
"""

ARRIVAL_LAGS = """
    WITH sale AS (
        SELECT DISTINCT sale_id, store_id, (epoch_us(received_ts) - epoch_us(sale_ts)) / 1e6 AS lag
        FROM raw_sales)
    SELECT store_id, count(*) AS sale_count, count(*) - count(lag) AS undated,
           count(*) FILTER (lag < 0) AS early,
           count(*) FILTER (lag BETWEEN 0 AND 3600) AS within_hour,
           count(*) FILTER (lag > 3600 AND lag <= 86400) AS within_day,
           count(*) FILTER (lag > 86400) AS later,
           list(lag ORDER BY lag NULLS LAST)[ceil(0.95 * count(lag))::BIGINT] AS p95_lag_s,
           max(lag) AS max_lag_s
    FROM sale GROUP BY store_id
"""

KEY_COUNTS = """
    SELECT key_name, key_value, count(*) AS approx_rows,
           (SELECT count(*) FROM raw_sales) AS total_rows
    FROM (SELECT store_id::VARCHAR AS store_id, item_id::VARCHAR AS item_id,
                 lower(trim(customer_email, ' ')) AS customer_email FROM raw_sales)
         UNPIVOT (key_value FOR key_name IN (COLUMNS(*)))
    GROUP BY key_name, key_value
"""

# The sketch matches this result exactly as long as it has a counter for every distinct value.
HOT_KEYS = f"SELECT * FROM ({KEY_COUNTS}) WHERE approx_rows * 100 > total_rows"
