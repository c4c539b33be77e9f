"""DuckDB reference queries for the deterministic parts of the model outputs."""

from tillhouse.marts.duckdb_sql import STORE_DAYS
from tillhouse.plans.duckdb_sql import CLEAN_ORDERS, CLEAN_SALES

DISCOUNT_REGRESSIONS = f"""
    SELECT region, count(*) AS sale_count,
           if(count(DISTINCT discount_pct) > 1, regr_intercept(quantity, discount_pct), NULL)
               AS intercept,
           if(count(DISTINCT discount_pct) > 1, regr_slope(quantity, discount_pct), NULL) AS slope,
           if(count(DISTINCT discount_pct) > 1 AND count(DISTINCT quantity) > 1,
              regr_r2(quantity, discount_pct), NULL) AS r_squared,
           intercept + 0.2 * slope AS units_at_20_pct
    FROM ({CLEAN_SALES}) WHERE discount_pct IS NOT NULL GROUP BY region
"""

FORECAST_BASELINES = f"""
    WITH daily AS ({STORE_DAYS}),
    latest AS (SELECT max(sale_date) FROM daily),
    calendar AS (
        SELECT store_id,
               unnest(generate_series(min(sale_date), (FROM latest), INTERVAL 1 DAY))::DATE
                   AS sale_date
        FROM daily GROUP BY store_id HAVING (FROM latest) - min(sale_date) >= 55),
    series AS (
        SELECT store_id, sale_date, coalesce(revenue, 0)::DOUBLE AS actual,
               sale_date > (FROM latest) - 28 AS held_out
        FROM calendar LEFT JOIN daily USING (store_id, sale_date))
    SELECT store_id, sale_date, actual,
           avg(actual) FILTER (NOT held_out) OVER (PARTITION BY store_id, dayofweek(sale_date))
               AS baseline
    FROM series QUALIFY held_out
"""

ORDER_SPLITS = f"""
    SELECT order_id, is_promo,
           CASE WHEN is_promo IS NULL THEN 'unlabelled' WHEN order_id % 5 = 0 THEN 'test'
                ELSE 'train' END AS split
    FROM ({CLEAN_ORDERS})
"""

PURCHASES = """
    SELECT DISTINCT ss_customer_sk AS customer, ss_item_sk AS item,
           ss_sold_date_sk > max(ss_sold_date_sk) OVER () - 60 AS held_out
    FROM store_sales WHERE ss_customer_sk IS NOT NULL AND ss_sold_date_sk IS NOT NULL
"""
