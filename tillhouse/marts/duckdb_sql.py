"""DuckDB reference queries for the marts, written for clarity rather than performance."""

from tillhouse.plans.duckdb_sql import CLEAN_ORDERS, CLEAN_SALES, TICKET_DAY

DATED_SALES = f"""
    SELECT * FROM ({CLEAN_SALES}) WHERE sale_date IS NOT NULL AND net_amount IS NOT NULL
"""

STORE_DAYS = f"""
    SELECT store_id, sale_date, sum(net_amount) AS revenue FROM ({DATED_SALES}) GROUP BY ALL
"""

GEO_ROLLUP = f"""
    WITH levels AS (
        SELECT ['city', 'region', '', 'total'][grouping(region, city) + 1] AS geo_level,
               region, city,
               count(*) AS sales_count, sum(net_amount)::DOUBLE AS revenue,
               count(DISTINCT customer_email) AS unique_customers
        FROM ({CLEAN_SALES}) GROUP BY ROLLUP (region, city))
    SELECT *, revenue / (SELECT nullif(revenue, 0) FROM levels WHERE geo_level = 'total')
              AS revenue_share
    FROM levels
"""

MONTHLY_GROWTH = f"""
    WITH monthly AS (
        SELECT store_id, date_trunc('month', sale_date)::DATE AS month_start, region,
               sum(net_amount) AS revenue
        FROM ({DATED_SALES}) GROUP BY ALL)
    SELECT m.store_id, m.month_start, m.region, m.revenue::DOUBLE AS revenue,
           p.revenue::DOUBLE AS previous_revenue,
           (m.revenue - p.revenue)::DOUBLE / nullif(p.revenue, 0)::DOUBLE AS growth,
           rank() OVER (PARTITION BY m.region, m.month_start ORDER BY m.revenue DESC)::INT
               AS region_rank
    FROM monthly m LEFT JOIN monthly p
      ON p.store_id = m.store_id AND p.month_start = m.month_start - INTERVAL 1 MONTH
"""

ROLLING_REVENUE = f"""
    WITH daily AS ({STORE_DAYS}),
    calendar AS (
        SELECT store_id,
               unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE
                   AS sale_date
        FROM daily GROUP BY store_id),
    series AS (
        SELECT store_id, sale_date, coalesce(revenue, 0) AS amount
        FROM calendar LEFT JOIN daily USING (store_id, sale_date))
    SELECT store_id, sale_date, amount::DOUBLE AS revenue,
           sum(amount) OVER (w RANGE INTERVAL 6 DAYS PRECEDING)::DOUBLE AS revenue_7d,
           sum(amount) OVER (w RANGE INTERVAL 27 DAYS PRECEDING)::DOUBLE AS revenue_28d,
           sum(amount) OVER (PARTITION BY store_id, year(sale_date) ORDER BY sale_date)::DOUBLE
               AS revenue_ytd
    FROM series WINDOW w AS (PARTITION BY store_id ORDER BY sale_date)
"""

REVENUE_ANOMALIES = f"""
    WITH daily AS (SELECT *, (revenue * 100)::DOUBLE AS cents FROM ({STORE_DAYS})),
    usual AS (
        SELECT store_id, median(cents) AS middle, mad(cents) AS spread
        FROM daily GROUP BY store_id HAVING count(*) >= 14)
    SELECT store_id, sale_date, revenue::DOUBLE AS revenue, middle / 100 AS median_revenue,
           spread / 100 AS mad, (cents - middle) / spread AS score
    FROM daily JOIN usual USING (store_id) WHERE spread > 0 AND abs(cents - middle) > 5 * spread
"""

STORE_PROFIT = f"""
    WITH mart AS (
        SELECT ss_store_sk, date_trunc('month', {TICKET_DAY})::DATE AS month_start, store_name,
               region, count(*) AS line_count, count(DISTINCT ss_ticket_number) AS tickets,
               count(DISTINCT ss_customer_sk) AS customers,
               (sum(ss_net_paid::DECIMAL(20, 2)) FILTER (ss_net_profit IS NOT NULL))::DOUBLE
                   AS net_paid,
               (sum(ss_net_profit::DECIMAL(20, 2)) FILTER (ss_net_paid IS NOT NULL))::DOUBLE
                   AS net_profit,
               count(*) FILTER (ss_net_profit < 0) AS loss_lines
        FROM store_sales LEFT JOIN stores ON ss_store_sk = store_id GROUP BY ALL)
    SELECT *, net_profit / nullif(net_paid, 0) AS margin FROM mart
"""

_ITEM_SALES = f"SELECT * FROM ({CLEAN_SALES}) WHERE item_id IS NOT NULL AND net_amount IS NOT NULL"

TOP_ITEMS = f"""
    SELECT store_id,
           row_number() OVER (w ORDER BY sum(net_amount) DESC, item_id)::INT AS position,
           item_id, sum(quantity)::BIGINT AS units, sum(net_amount)::DOUBLE AS revenue,
           revenue / nullif(sum(sum(net_amount)) OVER w, 0)::DOUBLE AS revenue_share
    FROM ({_ITEM_SALES}) GROUP BY store_id, item_id
    WINDOW w AS (PARTITION BY store_id) QUALIFY position <= 10
"""

ABC_CLASSES = f"""
    WITH items AS (
        SELECT item_id, sum(net_amount) AS own, row_number() OVER w AS position,
               sum(own) OVER w AS so_far, sum(own) OVER () AS total
        FROM ({_ITEM_SALES}) GROUP BY item_id WINDOW w AS (ORDER BY own DESC, item_id))
    SELECT item_id, own::DOUBLE AS revenue, position, so_far::DOUBLE AS cumulative_revenue,
           CASE WHEN so_far - own < 0.8 * total THEN 'A'
                WHEN so_far - own < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
    FROM items
"""

CUSTOMER_ACTIVITY = f"""
    SELECT customer_email, (max(max(sale_date)) OVER () - max(sale_date))::INT AS recency_days,
           count(*) AS sale_count, sum(net_amount)::DOUBLE AS revenue
    FROM ({DATED_SALES}) GROUP BY customer_email
"""

RFM_SCORES = f"""
    WITH ranked AS (
        SELECT *, count(*) OVER () AS n, rank() OVER (ORDER BY recency_days DESC) - 1 AS r,
               rank() OVER (ORDER BY sale_count) - 1 AS f, rank() OVER (ORDER BY revenue) - 1 AS m
        FROM ({CUSTOMER_ACTIVITY}))
    SELECT * EXCLUDE (n, r, f, m), (1 + 5 * r // n)::INT AS r_score,
           (1 + 5 * f // n)::INT AS f_score, (1 + 5 * m // n)::INT AS m_score
    FROM ranked
"""

COHORT_RETENTION = f"""
    WITH sale AS (
        SELECT customer_email, sale_date,
               date_trunc('month', min(sale_date) OVER (PARTITION BY customer_email))::DATE
                   AS cohort_month
        FROM ({CLEAN_SALES}) WHERE sale_date IS NOT NULL),
    cohort AS (
        SELECT cohort_month, count(DISTINCT customer_email) AS cohort_size FROM sale GROUP BY ALL)
    SELECT cohort_month, date_diff('month', cohort_month, sale_date)::INT AS months_since,
           count(DISTINCT customer_email) AS active_customers, cohort_size,
           active_customers / cohort_size AS retention
    FROM sale JOIN cohort USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
"""

PROMO_COMPARISON = f"""
    SELECT region, category, count(*) AS order_count, sum(amount)::DOUBLE AS revenue,
           count(*) FILTER (is_promo) AS promo_orders,
           coalesce(sum(amount) FILTER (is_promo), 0)::DOUBLE AS promo_revenue,
           avg(qty) FILTER (is_promo) / avg(qty) FILTER (NOT is_promo) AS qty_lift
    FROM ({CLEAN_ORDERS}) GROUP BY region, category
"""

_ITEM_PAIR_COUNTS = """
    SELECT a.ss_item_sk AS item_a, b.ss_item_sk AS item_b, count(*) AS together
    FROM store_sales a JOIN store_sales b USING (ss_ticket_number)
    WHERE a.ss_item_sk <> b.ss_item_sk GROUP BY ALL
"""

BASKET_PAIRS = f"""
    WITH items AS (SELECT ss_item_sk AS item, count(*) AS n FROM store_sales GROUP BY ALL)
    SELECT item_a, item_b, together, a.n AS baskets_a, b.n AS baskets_b,
           together / a.n AS confidence,
           together * (SELECT count(DISTINCT ss_ticket_number) FROM store_sales) / (a.n * b.n)
               AS lift
    FROM ({_ITEM_PAIR_COUNTS}) JOIN items a ON a.item = item_a JOIN items b ON b.item = item_b
    WHERE item_a < item_b AND together >= 3
"""

FREQUENT_ITEMSETS = """
    WITH RECURSIVE total AS (SELECT count(DISTINCT ss_ticket_number) AS n FROM store_sales),
    needed AS (SELECT greatest(5, n / 500) FROM total),
    line AS (
        SELECT ss_ticket_number AS basket, ss_item_sk AS item FROM store_sales
        QUALIFY count(*) OVER (PARTITION BY item) >= (FROM needed)),
    held AS (
        SELECT basket, [item] AS items FROM line
        UNION ALL
        SELECT basket, list_append(items, item) AS grown
        FROM held JOIN line USING (basket) WHERE item > items[-1]
        QUALIFY count(*) OVER (PARTITION BY grown) >= (FROM needed))
    SELECT array_to_string(items, ',') AS itemset, len(items)::INT AS item_count,
           count(*) AS baskets, count(*) / (FROM total) AS support
    FROM held WHERE len(items) >= 2 GROUP BY items
"""

COPURCHASE_RANK = f"""
    WITH RECURSIVE link AS MATERIALIZED (
        SELECT item_a, item_b, together / sum(together) OVER (PARTITION BY item_a) AS share
        FROM ({_ITEM_PAIR_COUNTS})),
    node AS MATERIALIZED (SELECT item_a AS item, count(*) AS neighbours FROM link GROUP BY ALL),
    walk AS (
        SELECT 0 AS step, item, 1 / (SELECT count(*) FROM node) AS score FROM node
        UNION ALL
        SELECT step + 1, item_b, 0.15 / (SELECT count(*) FROM node) + 0.85 * sum(score * share)
        FROM walk JOIN link ON item = item_a WHERE step < 20 GROUP BY step, item_b)
    SELECT item AS ss_item_sk, neighbours, score FROM walk JOIN node USING (item) WHERE step = 20
"""

HOUSEHOLDS = """
    WITH RECURSIVE link AS MATERIALIZED (
        SELECT * FROM (
            SELECT DISTINCT ss_customer_sk AS person, ss_addr_sk AS address FROM store_sales
            WHERE person IS NOT NULL AND address IS NOT NULL)
        QUALIFY count(*) OVER (PARTITION BY address) <= 20),
    reach AS (
        SELECT DISTINCT ss_customer_sk AS person, ss_customer_sk AS origin
        FROM store_sales WHERE person IS NOT NULL
        UNION
        SELECT b.person, origin FROM reach JOIN link a USING (person) JOIN link b USING (address)
        WHERE origin < b.person),
    member AS (SELECT person, min(origin) AS household_id FROM reach GROUP BY person),
    household AS (
        SELECT household_id, count(DISTINCT person) AS household_size,
               count(DISTINCT address) AS address_count
        FROM member LEFT JOIN link USING (person) GROUP BY household_id)
    SELECT person AS ss_customer_sk, household.* FROM member JOIN household USING (household_id)
"""

DISTINCT_PER_STORE = f"""
    SELECT region, city, store_name, count(DISTINCT customer_email) AS customers,
           count(DISTINCT item_id) AS items
    FROM ({CLEAN_SALES}) GROUP BY ALL
"""

CUSTOMER_CUBE = f"""
    SELECT ['region_month', 'region', 'month', 'total'][grouping(region, month_start) + 1] AS scope,
           region, month_start, count(DISTINCT (store_id, sale_date)) AS store_days,
           count(DISTINCT customer_email) AS customers
    FROM (SELECT *, date_trunc('month', sale_date)::DATE AS month_start FROM ({CLEAN_SALES}))
    WHERE sale_date IS NOT NULL GROUP BY CUBE (region, month_start)
"""

SORTED_ORDER_VALUES = f"""
    SELECT store_id, list(net_amount::DOUBLE ORDER BY net_amount) AS nets
    FROM ({CLEAN_SALES}) WHERE net_amount IS NOT NULL GROUP BY store_id
"""

REGION_REVENUE = f"""
    SELECT stores.region, count(net_amount) AS sales,
           coalesce(sum(net_amount), 0)::DOUBLE AS revenue
    FROM stores LEFT JOIN ({CLEAN_SALES}) USING (store_id) GROUP BY stores.region
"""
