"""Reference SQL (DuckDB dialect) for the cleaned lines and the star.

Independent statements of what the Spark operators compute, written over the
input tables registered as views under their own names. Tests run them in
DuckDB and compare with the Spark results. ``STAR_CTES`` is a WITH-list that
query statements extend with their own SELECT.
"""

from __future__ import annotations

from cargolens.sources.tables import RAW_COLUMNS

RAW_JSON = "to_json(struct_pack(" + ", ".join(RAW_COLUMNS) + "))"


def half_up(num: str, den: str, scale: int = 2) -> str:
    """SQL for ``num / den`` (integers) rounded half up (away from zero)."""
    f = 10**scale
    return (
        f"(CASE WHEN ({den}) > 0 THEN sign({num}) * ((abs(CAST({num} AS HUGEINT)) * {2 * f} + ({den})) "
        f"// (2 * ({den}))) / {float(f)} END)"
    )


def mean_half_up(col: str, scale: int = 2) -> str:
    return half_up(f"sum({col})", f"count({col})", scale)


def pct(part: str, whole: str, scale: int = 2) -> str:
    return half_up(f"100 * ({part})", whole, scale)


DATE_RX = "'^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$'"
INT_RX = "'^[+-]?[0-9]+$'"
NUM_RX = "'^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$'"


def _ts(col: str) -> str:
    return f"(CASE WHEN regexp_matches({col}, {DATE_RX}) THEN try_strptime({col}, '%m/%d/%Y %H:%M') END)"


def _amount(col: str) -> str:
    return f"(CASE WHEN regexp_matches(trim({col}), {NUM_RX}) THEN TRY_CAST(trim({col}) AS DECIMAL(12,2)) END)"


def _amount_bad(col: str) -> str:
    return f"({col} IS NOT NULL AND {_amount(col)} IS NULL)"


def _qty(col: str) -> str:
    return f"(CASE WHEN regexp_matches(trim({col}), {INT_RX}) THEN TRY_CAST(trim({col}) AS INTEGER) END)"


RISK_SQL = (
    "CASE WHEN coalesce(delay > 0, false) AND coalesce(profit < 0, false) THEN 'High' "
    "WHEN coalesce(delay > 0, false) OR coalesce(profit < 0, false) THEN 'Medium' ELSE 'Low' END"
)

STAR_CTES = f"""
WITH raw_pos AS (
  SELECT *, row_number() OVER () AS src_pos FROM order_lines_raw
),
first_copy AS (
  SELECT * FROM raw_pos
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_card_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY src_pos) = 1
),
checked AS (
  SELECT *,
    {_ts('order_date')} AS order_ts,
    {_ts('shipping_date')} AS shipping_ts,
    {_qty('quantity')} AS qty,
    {_amount('sales')} AS sales_d,
    {_amount('benefit_per_order')} AS profit,
    days_shipping_real - days_shipment_scheduled AS delay
  FROM first_copy
),
judged AS (
  SELECT *,
    CASE WHEN order_ts IS NULL THEN 'bad_order_date'
         WHEN shipping_date IS NOT NULL AND shipping_ts IS NULL THEN 'bad_shipping_date'
         WHEN qty IS NULL THEN 'bad_quantity'
         WHEN {_amount_bad('sales')} OR {_amount_bad('benefit_per_order')} THEN 'bad_amount'
    END AS reason
  FROM checked
),
items AS (
  SELECT order_item_id, order_id, customer_id, product_card_id AS product_id,
    order_ts, shipping_ts, qty AS quantity, sales_d AS sales, profit, discount_rate,
    days_shipping_real AS days_real, days_shipment_scheduled AS days_scheduled,
    delay AS delivery_delay, {RISK_SQL} AS risk_level,
    product_card_id % 5 + 1 AS supplier_id, product_card_id % 3 + 1 AS warehouse_id,
    shipping_mode, delivery_status, late_delivery_risk, order_status, payment_type,
    customer_segment, coalesce(customer_lname, '') AS customer_lname,
    coalesce(customer_zipcode, '00000') AS customer_zipcode, category_name,
    coalesce(product_description, 'No description available') AS product_description,
    customer_fname, customer_city, customer_state, customer_country, category_id, product_name,
    CAST(product_price AS DECIMAL(12,2)) AS product_price, CAST(product_status AS VARCHAR) AS product_status,
    src_pos
  FROM judged WHERE reason IS NULL
),
customers AS (
  SELECT customer_id, customer_fname AS fname, customer_lname AS lname, customer_segment AS segment,
    customer_city AS city, customer_state AS state, customer_country AS country, customer_zipcode AS zipcode
  FROM items QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_item_id) = 1
),
products AS (
  SELECT product_id, category_id, category_name, product_name, product_price, product_status,
    product_description AS description
  FROM items QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY order_item_id) = 1
),
order_sums AS (
  SELECT order_id, CAST(sum(quantity) AS BIGINT) AS quantity, sum(sales) AS sales, sum(profit) AS profit
  FROM items GROUP BY order_id
),
order_first AS (
  SELECT * FROM items QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_item_id) = 1
),
orders AS (
  SELECT s.order_id, f.customer_id, f.product_id, s.quantity, s.sales, s.profit, f.order_ts AS order_date,
    f.order_status, f.payment_type
  FROM order_sums s JOIN order_first f ON f.order_id = s.order_id
),
shipments AS (
  SELECT order_id, shipping_ts AS shipping_date, shipping_mode, days_real AS days_shipping_real,
    days_scheduled AS days_shipment_scheduled, delivery_status, late_delivery_risk
  FROM items QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_item_id) = 1
),
inventory AS (
  SELECT inventory_id, product_id, warehouse_id, stock_level, coalesce(reorder_point, 50) AS reorder_point,
    coalesce(safety_stock, 10) AS safety_stock, coalesce(lead_time_days, 5) AS lead_time_days
  FROM inventory_snapshot
),
suppliers AS (
  SELECT supplier_id, supplier_name, email, phone, rating, status FROM supplier_registry
),
warehouses AS (
  SELECT warehouse_id, warehouse_name, city, state, country, capacity, manager FROM warehouse_registry
),
dim_customer AS (
  SELECT customer_id, fname AS customer_fname, lname AS customer_lname, segment AS customer_segment,
    city AS customer_city, state AS customer_state, country AS customer_country, zipcode AS customer_zipcode
  FROM customers
),
dim_product AS (
  SELECT product_id, category_id AS product_category_id, category_name AS product_category_name,
    product_name, product_price, product_status FROM products
),
dim_supplier AS (
  SELECT supplier_id, supplier_name, CAST(rating AS DECIMAL(3,2)) AS supplier_rating, status AS supplier_status
  FROM supplier_registry
),
dim_warehouse AS (
  SELECT warehouse_id, warehouse_name, city AS warehouse_city, state AS warehouse_state, capacity AS warehouse_capacity
  FROM warehouse_registry
),
dim_shipping AS (
  SELECT row_number() OVER (ORDER BY shipping_mode, delivery_status, shipping_date_real_days, shipping_date_scheduled_days) AS shipping_id, *
  FROM (SELECT DISTINCT shipping_mode, delivery_status, days_real AS shipping_date_real_days,
          days_scheduled AS shipping_date_scheduled_days FROM items)
),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, d AS full_date, CAST(day(d) AS INTEGER) AS day,
    CAST(month(d) AS INTEGER) AS month, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
    monthname(d) AS month_name, dayname(d) AS day_of_week
  FROM (SELECT DISTINCT CAST(order_ts AS DATE) AS d FROM items)
),
fact AS (
  SELECT i.order_item_id AS fact_id, i.order_id, i.customer_id, i.product_id, i.supplier_id, i.warehouse_id,
    CAST(strftime(i.order_ts, '%Y%m%d') AS INTEGER) AS date_id, s.shipping_id, i.quantity, i.sales, i.profit,
    i.delivery_delay, i.risk_level
  FROM items i JOIN dim_shipping s
    ON s.shipping_mode IS NOT DISTINCT FROM i.shipping_mode
   AND s.delivery_status IS NOT DISTINCT FROM i.delivery_status
   AND s.shipping_date_real_days IS NOT DISTINCT FROM i.days_real
   AND s.shipping_date_scheduled_days IS NOT DISTINCT FROM i.days_scheduled
)
"""

CLEAN_ORDER_ITEMS_SQL = STAR_CTES + """
SELECT order_item_id, order_id, customer_id, product_id, order_ts, shipping_ts, quantity, sales, profit,
  discount_rate, days_real, days_scheduled, delivery_delay, risk_level, supplier_id, warehouse_id,
  shipping_mode, delivery_status, late_delivery_risk, order_status, payment_type, customer_segment,
  customer_lname, customer_zipcode, category_name, product_description
FROM items
"""

QUARANTINE_ORDER_ITEMS_SQL = STAR_CTES + f"""
SELECT order_item_id, 'missing_key' AS reason, {RAW_JSON} AS raw_line
FROM raw_pos WHERE order_id IS NULL OR customer_id IS NULL OR product_card_id IS NULL
UNION ALL
SELECT order_item_id, reason, {RAW_JSON} AS raw_line FROM judged WHERE reason IS NOT NULL
"""

CUSTOMERS_TABLE_SQL = STAR_CTES + "SELECT * FROM customers"
DIM_CUSTOMER_SQL = STAR_CTES + "SELECT * FROM dim_customer"
PRODUCTS_TABLE_SQL = STAR_CTES + "SELECT * FROM products"
DIM_PRODUCT_SQL = STAR_CTES + "SELECT * FROM dim_product"
ORDERS_ROLLUP_SQL = STAR_CTES + "SELECT * FROM orders"
SHIPMENTS_TABLE_SQL = STAR_CTES + "SELECT order_id AS shipment_id, * FROM shipments"
INVENTORY_LOAD_SQL = STAR_CTES + "SELECT * FROM inventory"
DIM_SUPPLIER_SQL = STAR_CTES + "SELECT * FROM dim_supplier"
DIM_WAREHOUSE_SQL = STAR_CTES + "SELECT * FROM dim_warehouse"
DIM_DATE_SQL = STAR_CTES + "SELECT * FROM dim_date"
