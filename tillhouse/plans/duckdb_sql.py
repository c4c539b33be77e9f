"""DuckDB reference queries for the layer jobs, using decimal arithmetic over the input tables."""

BRONZE_SALES = "SELECT * FROM raw_sales"

EXCHANGED_ORDERS = "SELECT * FROM store_orders"

_SILVER_TEMPLATE = """
    SELECT sale_id, store_id, store_name, city, region, item_id, quantity, unit_price, discount_pct,
           quantity * unit_price::DECIMAL(20, 2) AS gross_amount,
           round(gross_amount * discount_pct::DECIMAL(4, 3), 2) AS discount_amount,
           gross_amount - discount_amount AS net_amount,
           sale_ts,
           (sale_ts AT TIME ZONE 'UTC')::DATE AS sale_date,
           lower(trim(sale.customer_email, ' ')) AS customer_email
    FROM ({sales}) AS sale JOIN stores USING (store_id)
    WHERE quantity > 0 AND unit_price > 0 AND sale.customer_email IS NOT NULL
"""

_AMOUNTS_AS_DOUBLES = """
    SELECT * REPLACE (gross_amount::DOUBLE AS gross_amount,
                      discount_amount::DOUBLE AS discount_amount,
                      net_amount::DOUBLE AS net_amount)
"""

CLEAN_SALES = _SILVER_TEMPLATE.format(sales="SELECT DISTINCT * FROM raw_sales")

SILVER_SALES = f"{_AMOUNTS_AS_DOUBLES} FROM ({CLEAN_SALES})"

LATEST_CORRECTIONS = """
    SELECT * FROM sale_corrections WHERE change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY sale_id ORDER BY changed_ts DESC, correction_id DESC) = 1
"""

_CORRECTED_SALES = f"""
    WITH winner AS ({LATEST_CORRECTIONS})
    SELECT DISTINCT * FROM raw_sales WHERE sale_id NOT IN (SELECT sale_id FROM winner)
    UNION ALL BY NAME
    SELECT * FROM winner WHERE change_type = 'upsert'
"""

CORRECTED_SILVER = (
    f"{_AMOUNTS_AS_DOUBLES} FROM ({_SILVER_TEMPLATE.format(sales=_CORRECTED_SALES)})"
)

_HAS_CORRECTION = f"sale_id IN (SELECT sale_id FROM ({LATEST_CORRECTIONS}))"

CORRECTION_IMPACT = f"""
    WITH versions AS (
        SELECT *, false AS corrected FROM ({CLEAN_SALES})
        UNION ALL
        SELECT *, true FROM ({_SILVER_TEMPLATE.format(sales=_CORRECTED_SALES)}))
    SELECT sale_date, count(*) FILTER (NOT corrected AND {_HAS_CORRECTION}) AS sales_leaving,
           count(*) FILTER (corrected AND {_HAS_CORRECTION}) AS sales_entering,
           coalesce(sum(if(corrected, net_amount, -net_amount)), 0)::DOUBLE AS revenue_change
    FROM versions GROUP BY sale_date HAVING sales_leaving + sales_entering > 0
"""

FLAGGED_SALES = """
    SELECT *, coalesce(quantity <= 0, true) AS bad_quantity,
           coalesce(unit_price <= 0, true) AS bad_price,
           customer_email IS NULL AS missing_email,
           coalesce(store_id NOT IN (SELECT store_id FROM stores), true) AS unknown_store
    FROM raw_sales
"""

REJECTED_SALES = f"""
    SELECT * EXCLUDE (bad_quantity, bad_price, missing_email, unknown_store),
           concat_ws(',', if(bad_quantity, 'bad_quantity', NULL), if(bad_price, 'bad_price', NULL),
                     if(missing_email, 'missing_email', NULL),
                     if(unknown_store, 'unknown_store', NULL)) AS reasons,
           count(*) AS copies
    FROM ({FLAGGED_SALES})
    WHERE bad_quantity OR bad_price OR missing_email OR unknown_store
    GROUP BY ALL
"""

_STORE_MART_TEMPLATE = """
    SELECT region, city, store_name, count(*) AS sales_count,
           sum(quantity)::BIGINT AS total_quantity,
           sum(net_amount)::DOUBLE AS total_revenue,
           ((sum(net_amount) * 200)::HUGEINT + count(net_amount))
               // nullif(2 * count(net_amount), 0) / 100 AS avg_order_value,
           count(DISTINCT customer_email) AS unique_customers
    FROM ({silver}) GROUP BY region, city, store_name
"""

_DAILY_MART_TEMPLATE = """
    SELECT sale_date, count(*) AS orders, sum(net_amount)::DOUBLE AS revenue,
           ((sum(discount_pct::DECIMAL(4, 3)) * 2000)::HUGEINT + count(discount_pct))
               // nullif(2 * count(discount_pct), 0) / 1000 AS avg_discount
    FROM ({silver}) GROUP BY sale_date
"""

SALES_BY_STORE = _STORE_MART_TEMPLATE.format(silver=CLEAN_SALES)

DAILY_REVENUE = _DAILY_MART_TEMPLATE.format(silver=CLEAN_SALES)

CORRECTED_LAKE_SUMMARY = f"""
    WITH silver AS ({_SILVER_TEMPLATE.format(sales=_CORRECTED_SALES)})
    SELECT 'gold/sales_by_store' AS dataset, * RENAME (total_revenue AS revenue)
    FROM ({_STORE_MART_TEMPLATE.format(silver="FROM silver")})
    UNION ALL BY NAME
    SELECT 'gold/daily_revenue' AS dataset, * RENAME (orders AS sales_count)
    FROM ({_DAILY_MART_TEMPLATE.format(silver="FROM silver")})
    UNION ALL BY NAME
    SELECT 'silver/sales' AS dataset, count(*) AS sales_count,
           sum(quantity)::BIGINT AS total_quantity, sum(net_amount)::DOUBLE AS revenue
    FROM silver
    UNION ALL BY NAME
    SELECT 'bronze/sales' AS dataset, count(*) AS sales_count FROM raw_sales
"""

TOP_STORES = f"""
    SELECT row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, region NULLS LAST,
                              city NULLS LAST, store_name NULLS LAST)::INT AS position, *
    FROM ({SALES_BY_STORE}) QUALIFY position <= 5
"""

FIRST_DAYS = f"""
    SELECT row_number() OVER (ORDER BY sale_date NULLS FIRST)::INT AS position, *
    FROM ({DAILY_REVENUE}) QUALIFY position <= 5
"""

LAYER_TOTALS = f"""
    WITH silver AS ({CLEAN_SALES}), total AS (SELECT sum(net_amount)::DOUBLE FROM silver)
    SELECT 'bronze/sales' AS dataset, count(*) AS row_count, NULL::DOUBLE AS revenue FROM raw_sales
    UNION ALL SELECT 'bronze/stores', count(*), NULL FROM stores
    UNION ALL SELECT 'silver/sales', count(*), (FROM total) FROM silver
    UNION ALL SELECT 'gold/sales_by_store', count(*), (FROM total)
              FROM (SELECT DISTINCT region, city, store_name FROM silver)
    UNION ALL SELECT 'gold/daily_revenue', count(*), (FROM total)
              FROM (SELECT DISTINCT sale_date FROM silver)
"""

_ORDER_TIME = r"""
    if(regexp_full_match(trim(order_date, ' '),
                         '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?'),
       try_cast(trim(order_date, ' ') AS TIMESTAMP), NULL)
"""

_LATEST_ORDERS = f"""
    SELECT * FROM (
        SELECT order_id, store_id, nullif(lower(trim(region, ' ')), '') AS region,
               nullif(lower(trim(category, ' ')), '') AS category, price, qty,
               price::DECIMAL(20, 2) * qty AS amount,
               {_ORDER_TIME} AT TIME ZONE 'UTC' AS order_ts, order_date, is_promo
        FROM store_orders)
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY order_ts DESC NULLS LAST, qty DESC NULLS LAST, price DESC NULLS LAST,
                 store_id DESC NULLS LAST, region DESC NULLS LAST, category DESC NULLS LAST,
                 is_promo DESC NULLS LAST, order_date DESC NULLS LAST) = 1
"""

CLEAN_ORDERS = f"""
    SELECT * EXCLUDE (order_date) FROM ({_LATEST_ORDERS})
    WHERE order_ts IS NOT NULL AND price > 0 AND qty > 0
"""

REJECTED_ORDERS = f"""
    SELECT * EXCLUDE (amount, order_ts),
           concat_ws(',', if(order_ts IS NULL, 'bad_date', NULL), if(price > 0, NULL, 'bad_price'),
                     if(qty > 0, NULL, 'bad_qty')) AS reasons
    FROM ({_LATEST_ORDERS}) ANTI JOIN ({CLEAN_ORDERS}) USING (order_id)
"""

SILVER_ORDERS = f"SELECT * REPLACE (amount::DOUBLE AS amount) FROM ({CLEAN_ORDERS})"

TICKET_DAY = "(DATE '2024-01-01' + (ss_sold_date_sk - 2460311)::INT)"

SALES_LEDGER = f"""
    SELECT 'till' AS channel, sale_id AS source_id, store_id, item_id, NULL::VARCHAR AS category,
           quantity, unit_price, (sale_ts AT TIME ZONE 'UTC')::DATE AS sale_date
    FROM raw_sales
    UNION ALL
    SELECT 'ticket', ss_ticket_number, ss_store_sk, ss_item_sk, NULL, ss_quantity, ss_sales_price,
           {TICKET_DAY}
    FROM store_sales
    UNION ALL
    SELECT 'order', order_id, store_id, NULL, category, qty, price, ({_ORDER_TIME})::DATE
    FROM store_orders
"""

SEQUENCE_ORDERS = """
    SELECT n AS order_id, n % 200 AS store_id,
           ['Москва', 'СПб', 'Казань', 'Екатеринбург', 'Новосибирск'][n % 5 + 1] AS region,
           ['Электроника', 'Одежда', 'Продукты'][n % 3 + 1] AS category,
           (n % 1000 * 10)::DOUBLE AS price, (n % 10)::INT AS qty, '2024-01-01' AS order_date,
           n % 2 = 0 AS is_promo
    FROM (SELECT row_number() OVER () AS n FROM store_orders)
"""

GRID_ORDERS = """
    SELECT n AS order_id, n % 200 AS store_id,
           ['Москва', 'Санкт-Петербург', 'Казань', 'Екатеринбург', 'Новосибирск', 'Сочи',
            'Краснодар'][n % 7 + 1] AS region,
           ['Электроника', 'Одежда', 'Продукты', 'Дом', 'Спорт', 'Книги', 'Игрушки'][n % 7 + 1]
               AS category,
           (n % 10000 * 10)::DOUBLE AS price, (n % 10)::INT AS qty, '2024-01-01' AS order_date,
           n % 2 = 0 AS is_promo
    FROM (SELECT 1000 * grid_row + unnest(generate_series(1, 1000)) AS n
          FROM (SELECT unnest(generate_series(1, (count(*) + 999) // 1000)) AS grid_row
                FROM store_orders))
"""
