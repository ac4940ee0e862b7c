"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is one query over the department tables registered as views
under their own names. The queries are written independently of the Spark
plans, in the most literal form (window ``row_number`` for every "keep the
smallest row", pairwise joins where the rule is stated over pairs), and money
is rounded half-up in integer cents, so the tests can compare the Spark
results with them exactly. ``now`` is 2024-06-30 00:00:00 and the calendar
runs from 2020-01-01 to 2025-12-31, the library's defaults.
"""

# Shared building blocks (common table expressions). Amount rounding uses
# integer cents: round_half_up(n / d) = sign(n) * ((2|n| + d) // (2d)).

_HEADERS = """
hdr_ranked AS (
    SELECT order_id, user_id, estimated_arrival, transaction_date,
           row_number() OVER (PARTITION BY order_id
               ORDER BY transaction_date ASC NULLS LAST, user_id ASC NULLS LAST,
                        estimated_arrival ASC NULLS LAST) AS rn
    FROM order_headers WHERE order_id IS NOT NULL
),
hdr AS (SELECT order_id, user_id, estimated_arrival, transaction_date FROM hdr_ranked WHERE rn = 1)
"""

_CALENDAR = """
cal AS (
    SELECT CAST(d AS DATE) AS full_date,
           CAST(date_diff('day', DATE '2020-01-01', CAST(d AS DATE)) + 1 AS BIGINT) AS date_key
    FROM range(DATE '2020-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)
)
"""

_DIMENSIONS = """
cust_pairs AS (
    SELECT p.user_id AS p_uid, j.user_id AS j_uid, COALESCE(p.user_id, j.user_id) AS uid,
           COALESCE(p.name, j.name) AS name, j.job_title, j.job_level
    FROM customer_profiles p FULL OUTER JOIN customer_jobs j ON p.user_id = j.user_id
),
cust_valid AS (
    SELECT *, TRY_CAST(substr(uid, 5) AS INTEGER) AS customer_id FROM cust_pairs
    WHERE regexp_full_match(uid, 'USER[0-9]+')
),
cust_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY p_uid ASC NULLS LAST, j_uid ASC NULLS LAST,
        name ASC NULLS LAST, job_title ASC NULLS LAST, job_level ASC NULLS LAST) AS rn
    FROM cust_valid WHERE customer_id IS NOT NULL
),
dim_customer AS (
    SELECT CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS customer_key, customer_id, name,
           COALESCE(job_title, '') AS job_title, COALESCE(job_level, '') AS job_level
    FROM cust_ranked WHERE rn = 1
),
prod_ranked AS (
    SELECT TRY_CAST(substr(product_id, 8) AS INTEGER) AS pid, product_id AS raw_id, product_name, product_type,
           CAST(price AS DECIMAL(12,2)) AS price,
           row_number() OVER (PARTITION BY TRY_CAST(substr(product_id, 8) AS INTEGER)
               ORDER BY product_id ASC NULLS LAST, product_name ASC NULLS LAST, product_type ASC NULLS LAST,
                        price ASC NULLS LAST) AS rn
    FROM product_catalog WHERE regexp_full_match(product_id, 'PRODUCT[0-9]+')
),
dim_product AS (
    SELECT CAST(row_number() OVER (ORDER BY pid) AS BIGINT) AS product_key, pid AS product_id, product_name,
           product_type, price
    FROM prod_ranked WHERE rn = 1 AND pid IS NOT NULL
),
merch_seen AS (
    SELECT TRY_CAST(substr(merchant_id, 9) AS INTEGER) AS mid, min(merchant_id) AS raw_id
    FROM order_assignments WHERE regexp_full_match(merchant_id, 'MERCHANT[0-9]+')
    GROUP BY 1 HAVING mid IS NOT NULL
),
dim_merchant AS (
    SELECT CAST(row_number() OVER (ORDER BY s.mid) AS BIGINT) AS merchant_key, s.mid AS merchant_id,
           COALESCE((SELECT min(r.name) FROM merchant_registry r WHERE r.merchant_id = s.raw_id),
                    'Unknown Merchant') AS merchant_name
    FROM merch_seen s
),
staff_ranked AS (
    SELECT TRY_CAST(substr(staff_id, 6) AS INTEGER) AS sid, name,
           row_number() OVER (PARTITION BY TRY_CAST(substr(staff_id, 6) AS INTEGER)
               ORDER BY staff_id ASC NULLS LAST, name ASC NULLS LAST) AS rn
    FROM staff_roster WHERE regexp_full_match(staff_id, 'STAFF[0-9]+')
),
dim_staff AS (
    SELECT CAST(row_number() OVER (ORDER BY sid) AS BIGINT) AS staff_key, sid AS staff_id, name AS staff_name
    FROM staff_ranked WHERE rn = 1 AND sid IS NOT NULL
),
camp_seen AS (
    SELECT TRY_CAST(regexp_extract(campaign_id, '[0-9]+') AS INTEGER) AS cid, min(campaign_id) AS raw_id
    FROM campaign_touches WHERE campaign_id IS NOT NULL AND regexp_matches(campaign_id, '[0-9]')
    GROUP BY 1 HAVING cid IS NOT NULL
),
camp_cat AS (
    SELECT campaign_id, campaign_name, campaign_description, discount,
           row_number() OVER (PARTITION BY campaign_id ORDER BY campaign_name ASC NULLS LAST,
               campaign_description ASC NULLS LAST, discount ASC NULLS LAST) AS rn
    FROM campaign_catalog WHERE campaign_id IS NOT NULL
),
dim_campaign AS (
    SELECT CAST(row_number() OVER (ORDER BY s.cid) AS BIGINT) AS campaign_key, s.cid AS campaign_id,
           COALESCE(c.campaign_name, 'Unknown Campaign') AS campaign_name,
           c.campaign_description, c.discount
    FROM camp_seen s LEFT JOIN camp_cat c ON c.campaign_id = s.raw_id AND c.rn = 1
)
"""

_FACT = """
lines AS (
    SELECT order_id, count(*) AS price_lines,
           sum(TRY_CAST(NULLIF(regexp_replace(quantity, '[^0-9]', '', 'g'), '') AS BIGINT)) AS total_quantity,
           CAST(sum(price) * 100 AS HUGEINT) AS price_cents, count(price) AS price_count
    FROM line_prices WHERE order_id IS NOT NULL GROUP BY order_id
),
prods AS (
    SELECT order_id, min(product_id) AS first_product_id FROM line_products
    WHERE order_id IS NOT NULL GROUP BY order_id
),
assign AS (
    SELECT order_id, merchant_id, staff_id FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY merchant_id ASC NULLS LAST,
                                     staff_id ASC NULLS LAST) AS rn
        FROM order_assignments WHERE order_id IS NOT NULL) WHERE rn = 1
),
touch AS (
    SELECT order_id, campaign_id, availed FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY campaign_id ASC NULLS LAST,
                                     availed ASC NULLS LAST) AS rn
        FROM campaign_touches WHERE order_id IS NOT NULL) WHERE rn = 1
),
delay AS (SELECT order_id, min(delay_in_days) AS delay_in_days FROM delivery_delays GROUP BY order_id),
fact_base AS (
    SELECT h.order_id, h.transaction_date,
           CASE WHEN regexp_full_match(h.user_id, 'USER[0-9]+') THEN TRY_CAST(substr(h.user_id, 5) AS INTEGER) END AS cust_no,
           TRY_CAST(regexp_extract(p.first_product_id, 'PRODUCT([0-9]+)', 1) AS INTEGER) AS prod_no,
           CASE WHEN regexp_full_match(a.merchant_id, 'MERCHANT[0-9]+') THEN TRY_CAST(substr(a.merchant_id, 9) AS INTEGER) END AS merch_no,
           CASE WHEN regexp_full_match(a.staff_id, 'STAFF[0-9]+') THEN TRY_CAST(substr(a.staff_id, 6) AS INTEGER) END AS staff_no,
           TRY_CAST(regexp_extract(t.campaign_id, '[0-9]+') AS INTEGER) AS camp_no,
           CASE WHEN regexp_full_match(h.estimated_arrival, '[0-9]+days')
                     THEN h.transaction_date + TRY_CAST(regexp_extract(h.estimated_arrival, '^([0-9]+)', 1) AS INTEGER)
                WHEN regexp_full_match(h.estimated_arrival, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN TRY_CAST(h.estimated_arrival AS DATE) END AS arrival_date,
           l.price_lines, l.total_quantity, l.price_cents, l.price_count,
           t.availed, d.delay_in_days, COALESCE(d.delay_in_days, 0) AS dly
    FROM hdr h
    LEFT JOIN lines l ON l.order_id = h.order_id
    LEFT JOIN prods p ON p.order_id = h.order_id
    LEFT JOIN assign a ON a.order_id = h.order_id
    LEFT JOIN touch t ON t.order_id = h.order_id
    LEFT JOIN delay d ON d.order_id = h.order_id
    WHERE h.transaction_date IS NOT NULL
),
fact_orders AS (
    SELECT f.order_id, dc.customer_key, dp.product_key, dm.merchant_key, ds.staff_key, dk.campaign_key,
           od.date_key AS order_date_key, ad.date_key AS estimated_arrival_key,
           CAST(COALESCE(f.total_quantity, 1) AS INTEGER) AS quantity,
           CAST(COALESCE(CAST(sign(f.price_cents) * ((2 * abs(f.price_cents) + f.price_count) // (2 * f.price_count)) AS DECIMAL(18,0)) * 0.01, 0) AS DECIMAL(12,2)) AS unit_price,
           CAST(COALESCE(CAST(sign(f.total_quantity * f.price_cents) * ((2 * abs(f.total_quantity * f.price_cents) + f.price_count) // (2 * f.price_count)) AS DECIMAL(30,0)) * 0.01, 0) AS DECIMAL(14,2)) AS gross_amount,
           CAST(0 AS DECIMAL(14,2)) AS discount_amount,
           f.availed <> 0 AS availed,
           CASE WHEN f.dly = 0 THEN 'Delivered' WHEN f.dly > 0 THEN 'Delayed' ELSE 'Unknown' END AS delivery_status,
           'Standard' AS logistics_provider,
           CAST(24 + 24 * f.dly AS INTEGER) AS processing_time_hours,
           f.dly = 0 AS on_time_delivery
    FROM fact_base f
    LEFT JOIN dim_customer dc ON dc.customer_id = f.cust_no
    LEFT JOIN dim_product dp ON dp.product_id = f.prod_no
    LEFT JOIN dim_merchant dm ON dm.merchant_id = f.merch_no
    LEFT JOIN dim_staff ds ON ds.staff_id = f.staff_no
    LEFT JOIN dim_campaign dk ON dk.campaign_id = f.camp_no
    LEFT JOIN cal od ON od.full_date = f.transaction_date
    LEFT JOIN cal ad ON ad.full_date = f.arrival_date
)
"""

DEDUPE_ORDER_HEADERS_SQL = "WITH" + _HEADERS + """,
stats AS (SELECT order_id, count(*) AS header_rows FROM order_headers WHERE order_id IS NOT NULL GROUP BY order_id),
vers AS (SELECT order_id, count(*) AS versions FROM (SELECT DISTINCT order_id, user_id, estimated_arrival,
         transaction_date FROM order_headers WHERE order_id IS NOT NULL) GROUP BY order_id)
SELECT h.order_id, h.user_id, h.estimated_arrival, h.transaction_date,
       CAST(s.header_rows AS BIGINT) AS header_rows, CAST(v.versions AS BIGINT) AS versions
FROM hdr h JOIN stats s USING (order_id) JOIN vers v USING (order_id)
"""

ORDER_LINE_ROLLUP_SQL = """
WITH l AS (
    SELECT order_id, count(*) AS price_lines,
           sum(TRY_CAST(NULLIF(regexp_replace(quantity, '[^0-9]', '', 'g'), '') AS BIGINT)) AS total_quantity,
           CAST(sum(price) * 100 AS HUGEINT) AS cents, count(price) AS n
    FROM line_prices WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT order_id, CAST(price_lines AS BIGINT) AS price_lines, CAST(total_quantity AS BIGINT) AS total_quantity,
       CAST(CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS unit_price,
       CAST(CAST(sign(total_quantity * cents) * ((2 * abs(total_quantity * cents) + n) // (2 * n)) AS DECIMAL(30,0)) * 0.01
            AS DECIMAL(14,2)) AS gross_amount
FROM l
"""

REPRESENTATIVE_PRODUCT_SQL = """
WITH p AS (
    SELECT order_id, min(product_id) AS first_product_id,
           min(CASE WHEN regexp_full_match(product_id, 'PRODUCT[0-9]+') THEN product_id END) AS first_valid
    FROM line_products WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT order_id, first_product_id,
       TRY_CAST(regexp_extract(first_product_id, 'PRODUCT([0-9]+)', 1) AS INTEGER) AS lenient_number,
       CASE WHEN regexp_full_match(first_product_id, 'PRODUCT[0-9]+')
            THEN TRY_CAST(substr(first_product_id, 8) AS INTEGER) END AS strict_number,
       TRY_CAST(substr(first_valid, 8) AS INTEGER) AS first_valid_number
FROM p
"""

PARSE_PREFIXED_IDS_SQL = """
WITH raw AS (
    SELECT DISTINCT 'USER' AS prefix, user_id AS raw_id FROM order_headers WHERE user_id IS NOT NULL
    UNION SELECT DISTINCT 'MERCHANT', merchant_id FROM order_assignments WHERE merchant_id IS NOT NULL
    UNION SELECT DISTINCT 'STAFF', staff_id FROM order_assignments WHERE staff_id IS NOT NULL
    UNION SELECT DISTINCT 'PRODUCT', product_id FROM line_products WHERE product_id IS NOT NULL
)
SELECT prefix, raw_id,
       CASE WHEN regexp_full_match(raw_id, prefix || '[0-9]+')
            THEN TRY_CAST(substr(raw_id, length(prefix) + 1) AS INTEGER) END AS strict_id,
       TRY_CAST(regexp_extract(raw_id, prefix || '([0-9]+)', 1) AS INTEGER) AS lenient_id
FROM raw
"""

CAMPAIGN_ID_NUMBERS_SQL = """
WITH ids AS (
    SELECT campaign_id AS raw_id FROM campaign_touches WHERE campaign_id IS NOT NULL
    UNION SELECT campaign_id FROM campaign_catalog WHERE campaign_id IS NOT NULL
)
SELECT raw_id, TRY_CAST(regexp_extract(raw_id, '[0-9]+') AS INTEGER) AS campaign_number,
       raw_id IN (SELECT campaign_id FROM campaign_catalog WHERE campaign_id IS NOT NULL) AS in_catalog
FROM ids
"""

RESOLVE_ARRIVAL_DATES_SQL = "WITH" + _HEADERS + """
SELECT order_id, transaction_date, estimated_arrival,
       CASE WHEN regexp_full_match(estimated_arrival, '[0-9]+days')
                 THEN transaction_date + TRY_CAST(regexp_extract(estimated_arrival, '^([0-9]+)', 1) AS INTEGER)
            WHEN regexp_full_match(estimated_arrival, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN TRY_CAST(estimated_arrival AS DATE) END AS arrival_date
FROM hdr
"""

DELIVERY_METRICS_BY_ORDER_SQL = "WITH" + _HEADERS + """,
d AS (SELECT order_id, min(delay_in_days) AS delay_in_days FROM delivery_delays GROUP BY order_id)
SELECT h.order_id, d.delay_in_days,
       CASE WHEN COALESCE(d.delay_in_days, 0) = 0 THEN 'Delivered'
            WHEN COALESCE(d.delay_in_days, 0) > 0 THEN 'Delayed' ELSE 'Unknown' END AS delivery_status,
       CAST(24 + 24 * COALESCE(d.delay_in_days, 0) AS INTEGER) AS processing_time_hours,
       COALESCE(d.delay_in_days, 0) = 0 AS on_time_delivery,
       'Standard' AS logistics_provider
FROM hdr h LEFT JOIN d USING (order_id)
"""

ON_TIME_WITH_GRACE_SQL = "WITH" + _HEADERS + """,
d AS (SELECT order_id, min(delay_in_days) AS delay_in_days FROM delivery_delays GROUP BY order_id)
SELECT h.order_id, d.order_id IS NOT NULL AS has_delay_row, d.delay_in_days,
       CASE WHEN d.order_id IS NULL THEN NULL WHEN d.delay_in_days <= 3 THEN TRUE ELSE FALSE END AS on_time_delivery
FROM hdr h LEFT JOIN d USING (order_id)
"""

ORPHAN_ORDER_ROWS_SQL = """
WITH known AS (SELECT DISTINCT order_id FROM order_headers WHERE order_id IS NOT NULL),
side AS (
    SELECT 'line_prices' AS source_table, order_id FROM line_prices
    UNION ALL SELECT 'line_products', order_id FROM line_products
    UNION ALL SELECT 'order_assignments', order_id FROM order_assignments
    UNION ALL SELECT 'campaign_touches', order_id FROM campaign_touches
    UNION ALL SELECT 'delivery_delays', order_id FROM delivery_delays
)
SELECT source_table,
       CAST(count(*) FILTER (WHERE s.order_id IS NOT NULL AND k.order_id IS NULL) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT s.order_id) FILTER (WHERE s.order_id IS NOT NULL AND k.order_id IS NULL) AS BIGINT) AS orphan_orders,
       CAST(count(*) FILTER (WHERE s.order_id IS NULL) AS BIGINT) AS null_order_rows,
       CAST(count(*) AS BIGINT) AS total_rows
FROM side s LEFT JOIN known k ON k.order_id = s.order_id
GROUP BY source_table
"""

DIM_CUSTOMER_SQL = "WITH" + _DIMENSIONS + """
SELECT customer_key, customer_id, name, job_title, job_level,
       TIMESTAMP '2024-06-30 00:00:00' AS effective_date, TIMESTAMP '9999-12-31 00:00:00' AS end_date,
       TRUE AS is_current, TIMESTAMP '2024-06-30 00:00:00' AS created_at, TIMESTAMP '2024-06-30 00:00:00' AS updated_at
FROM dim_customer
"""

DIM_PRODUCT_SQL = "WITH" + _DIMENSIONS + """
SELECT product_key, product_id, product_name, product_type, price,
       TIMESTAMP '2024-06-30 00:00:00' AS effective_date, TIMESTAMP '9999-12-31 00:00:00' AS end_date,
       TRUE AS is_current, TIMESTAMP '2024-06-30 00:00:00' AS created_at, TIMESTAMP '2024-06-30 00:00:00' AS updated_at
FROM dim_product
"""

DIM_MERCHANT_SQL = "WITH" + _DIMENSIONS + """
SELECT merchant_key, merchant_id, merchant_name,
       TIMESTAMP '2024-06-30 00:00:00' AS effective_date, TIMESTAMP '9999-12-31 00:00:00' AS end_date,
       TRUE AS is_current, TIMESTAMP '2024-06-30 00:00:00' AS created_at, TIMESTAMP '2024-06-30 00:00:00' AS updated_at
FROM dim_merchant
"""

DIM_STAFF_SQL = "WITH" + _DIMENSIONS + """
SELECT staff_key, staff_id, staff_name, CAST(NULL AS VARCHAR) AS role,
       TIMESTAMP '2024-06-30 00:00:00' AS effective_date, TIMESTAMP '9999-12-31 00:00:00' AS end_date,
       TRUE AS is_current, TIMESTAMP '2024-06-30 00:00:00' AS created_at, TIMESTAMP '2024-06-30 00:00:00' AS updated_at
FROM dim_staff
"""

DIM_CAMPAIGN_SQL = "WITH" + _DIMENSIONS + """
SELECT campaign_key, campaign_id, campaign_name, 'Marketing' AS campaign_type, campaign_description, discount,
       CAST(NULL AS DECIMAL(12,2)) AS campaign_cost, CAST(NULL AS VARCHAR) AS cost_type,
       CAST(NULL AS TIMESTAMP) AS cost_last_updated,
       TIMESTAMP '2024-06-30 00:00:00' AS effective_date, TIMESTAMP '9999-12-31 00:00:00' AS end_date,
       TRUE AS is_current, TIMESTAMP '2024-06-30 00:00:00' AS created_at, TIMESTAMP '2024-06-30 00:00:00' AS updated_at
FROM dim_campaign
"""

FACT_ORDERS_SQL = "WITH" + _HEADERS + "," + _CALENDAR + "," + _DIMENSIONS + "," + _FACT + """
SELECT order_id, customer_key, product_key, merchant_key, staff_key, campaign_key, order_date_key,
       estimated_arrival_key, quantity, unit_price, gross_amount, discount_amount, gross_amount AS net_amount,
       availed, delivery_status, logistics_provider, processing_time_hours, on_time_delivery,
       TIMESTAMP '2024-06-30 00:00:00' AS updated_at
FROM fact_orders
"""

CUSTOMER_SEGMENTS_SQL = "WITH" + _HEADERS + "," + _CALENDAR + "," + _DIMENSIONS + "," + _FACT + """,
seg AS (
    SELECT c.job_level, count(DISTINCT f.customer_key) AS customer_count, count(*) AS total_orders,
           CAST(sum(f.gross_amount) * 100 AS HUGEINT) AS rev_cents, sum(f.quantity) AS qty
    FROM fact_orders f JOIN dim_customer c ON c.customer_key = f.customer_key
    GROUP BY c.job_level
),
tot AS (SELECT sum(rev_cents) AS all_cents, sum(customer_count) AS all_customers FROM seg)
SELECT job_level, CAST(customer_count AS BIGINT) AS customer_count, CAST(total_orders AS BIGINT) AS total_orders,
       CAST(CAST(rev_cents AS DECIMAL(30,0)) * 0.01 AS DECIMAL(24,2)) AS total_revenue,
       CAST(CAST((2 * rev_cents + total_orders) // (2 * total_orders) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(16,2)) AS avg_order_value,
       CAST(CAST((2 * qty * 100 + total_orders) // (2 * total_orders) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(16,2)) AS avg_quantity_per_order,
       CASE WHEN all_cents = 0 THEN NULL ELSE CAST(CAST((2 * rev_cents * 10000 + all_cents) // (2 * all_cents) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(7,2)) END AS revenue_percentage,
       CASE WHEN all_customers = 0 THEN NULL ELSE CAST(CAST((2 * customer_count * 10000 + all_customers) // (2 * all_customers) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(7,2)) END AS customer_percentage
FROM seg, tot
"""

MERCHANT_PERFORMANCE_SQL = "WITH" + _HEADERS + "," + _CALENDAR + "," + _DIMENSIONS + "," + _FACT + """,
g AS (
    SELECT m.merchant_name, count(DISTINCT f.order_id) AS total_orders, count(DISTINCT f.customer_key) AS unique_customers,
           CAST(sum(f.gross_amount) * 100 AS HUGEINT) AS rev_cents,
           count(DISTINCT f.order_id) FILTER (WHERE f.on_time_delivery) AS on_time
    FROM fact_orders f JOIN dim_merchant m ON m.merchant_key = f.merchant_key
    GROUP BY m.merchant_name
),
tot AS (SELECT sum(rev_cents) AS all_cents FROM g)
SELECT merchant_name, CAST(total_orders AS BIGINT) AS total_orders, CAST(unique_customers AS BIGINT) AS unique_customers,
       CAST(CAST(rev_cents AS DECIMAL(30,0)) * 0.01 AS DECIMAL(24,2)) AS total_revenue,
       CAST(CAST((2 * rev_cents + total_orders) // (2 * total_orders) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(16,2)) AS avg_order_value,
       CAST(CAST((2 * rev_cents + total_orders) // (2 * total_orders) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(16,2)) AS revenue_per_order,
       CASE WHEN all_cents = 0 THEN NULL ELSE CAST(CAST((2 * rev_cents * 10000 + all_cents) // (2 * all_cents) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(7,2)) END AS revenue_share_percentage,
       CAST(on_time AS BIGINT) AS on_time_deliveries,
       CAST(CAST((2 * on_time * 10000 + total_orders) // (2 * total_orders) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(7,2)) AS on_time_delivery_rate
FROM g, tot
"""

DAILY_SALES_SQL = "WITH" + _HEADERS + "," + _CALENDAR + "," + _DIMENSIONS + "," + _FACT + """,
g AS (
    SELECT c.full_date, count(DISTINCT f.order_id) AS daily_orders, count(DISTINCT f.customer_key) AS daily_customers,
           CAST(sum(f.gross_amount) * 100 AS HUGEINT) AS rev_cents, sum(f.quantity) AS qty
    FROM fact_orders f JOIN cal c ON c.date_key = f.order_date_key
    GROUP BY c.full_date
)
SELECT full_date, CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
       strftime(full_date, '%B') AS month_name, CAST(quarter(full_date) AS INTEGER) AS quarter,
       CAST(daily_orders AS BIGINT) AS daily_orders, CAST(daily_customers AS BIGINT) AS daily_customers,
       CAST(CAST(rev_cents AS DECIMAL(30,0)) * 0.01 AS DECIMAL(24,2)) AS daily_revenue,
       CAST(CAST((2 * rev_cents + daily_orders) // (2 * daily_orders) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(16,2)) AS avg_order_value,
       CAST(qty AS BIGINT) AS daily_quantity_sold, CAST(0 AS DECIMAL(24,2)) AS daily_discounts,
       CASE WHEN dayofweek(full_date) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       'Regular' AS date_category
FROM g
"""


def _half_up(num: str, den: str, scale: int, decimal: str) -> str:
    """SQL for num / den rounded half-up to ``scale`` places, exact in integers.

    ``num`` and ``den`` must be integer expressions (cents, counts); NULL when
    ``den`` is 0.
    """
    f = 10 ** scale
    return (f"CASE WHEN ({den}) = 0 THEN NULL ELSE CAST(CAST(sign({num}) * ((2 * abs({num}) * {f} + ({den})) "
            f"// (2 * ({den}))) AS DECIMAL(38,0)) / {f} AS {decimal}) END")


_PERFORMANCE = """
touch_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY campaign_id ASC NULLS LAST, availed ASC NULLS LAST,
        transaction_date ASC NULLS LAST, estimated_arrival ASC NULLS LAST) AS rn
    FROM campaign_touches WHERE order_id IS NOT NULL
),
perf AS (
    SELECT CAST(row_number() OVER (ORDER BY t.order_id) AS BIGINT) AS campaign_perf_key, dk.campaign_key,
           t.order_id, c.date_key AS transaction_date_key, t.availed <> 0 AS availed,
           CASE WHEN regexp_full_match(t.estimated_arrival, '[0-9]+days')
                     THEN t.transaction_date + TRY_CAST(regexp_extract(t.estimated_arrival, '^([0-9]+)', 1) AS INTEGER)
                WHEN regexp_full_match(t.estimated_arrival, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN TRY_CAST(t.estimated_arrival AS DATE) END AS estimated_arrival,
           t.availed <> 0 AS conversion_flag
    FROM touch_ranked t
    LEFT JOIN dim_campaign dk ON dk.campaign_id = TRY_CAST(regexp_extract(t.campaign_id, '[0-9]+') AS INTEGER)
    LEFT JOIN cal c ON c.full_date = t.transaction_date
    WHERE t.rn = 1
),
costed AS (
    SELECT campaign_key, campaign_name, campaign_description,
           CAST(CASE campaign_name
               WHEN 'me neither' THEN 150000.00 WHEN 'stick a fork in it' THEN 140000.00
               WHEN 'you must be new here' THEN 135000.00 WHEN 'how do I get to the train station' THEN 145000.00
               WHEN 'mind your own beeswax' THEN 120000.00 WHEN 'wouldn''t you know it' THEN 118000.00
               WHEN 'pound for pound' THEN 119000.00
               WHEN 'could be written on the back of a postage stamp' THEN 115000.00
               WHEN 'on the huh' THEN 110000.00 WHEN 'would it hurt' THEN 117000.00
               ELSE 100000.00 END AS DECIMAL(12,2)) AS campaign_cost
    FROM dim_campaign
)
"""

_STAR = "WITH" + _HEADERS + "," + _CALENDAR + "," + _DIMENSIONS + "," + _FACT + "," + _PERFORMANCE

FACT_CAMPAIGN_PERFORMANCE_SQL = "WITH" + _CALENDAR + "," + _DIMENSIONS + "," + _PERFORMANCE + """
SELECT campaign_perf_key, campaign_key, order_id, transaction_date_key, availed, estimated_arrival, conversion_flag,
       TIMESTAMP '2024-06-30 00:00:00' AS created_at
FROM perf
"""

DASHBOARD_SUMMARY_SQL = _STAR + f""",
rows AS (
    SELECT c.full_date, f.order_id, f.customer_key, f.gross_amount, f.quantity, p.order_id IS NOT NULL AS has_campaign,
           COALESCE(p.availed, FALSE) AS used
    FROM fact_orders f JOIN cal c ON c.date_key = f.order_date_key LEFT JOIN perf p ON p.order_id = f.order_id
),
g AS (
    SELECT full_date, CAST(sum(gross_amount) * 100 AS HUGEINT) AS rev_cents, count(DISTINCT order_id) AS n_orders,
           count(DISTINCT customer_key) AS n_customers, sum(quantity) AS qty,
           count(DISTINCT order_id) FILTER (WHERE used) AS n_used,
           count(DISTINCT order_id) FILTER (WHERE has_campaign) AS n_campaign,
           CAST(COALESCE(sum(gross_amount) FILTER (WHERE used), 0) AS DECIMAL(24,2)) AS used_revenue
    FROM rows GROUP BY full_date
)
SELECT full_date, CAST(rev_cents / 100 AS DECIMAL(24,2)) AS daily_revenue, CAST(n_orders AS BIGINT) AS daily_orders,
       CAST(n_customers AS BIGINT) AS daily_customers,
       {_half_up("rev_cents", "n_orders * 100", 2, "DECIMAL(16,2)")} AS avg_order_value,
       CAST(qty AS BIGINT) AS daily_quantity_sold, CAST(0 AS DECIMAL(24,2)) AS daily_discounts,
       CAST(n_used AS BIGINT) AS daily_campaigns_availed, CAST(n_campaign AS BIGINT) AS daily_campaign_orders,
       {_half_up("n_used * 100", "n_campaign", 2, "DECIMAL(7,2)")} AS daily_campaign_avail_rate,
       used_revenue AS daily_campaign_revenue
FROM g
"""

MONTHLY_ROAS_SQL = _STAR + f""",
rows AS (
    SELECT date_trunc('month', c.full_date)::DATE AS month_year, k.campaign_name, k.campaign_cost, f.order_id,
           f.gross_amount, p.availed
    FROM fact_orders f JOIN perf p ON p.order_id = f.order_id JOIN costed k ON k.campaign_key = p.campaign_key
    JOIN cal c ON c.date_key = f.order_date_key
    WHERE k.campaign_cost > 0
),
g AS (
    SELECT month_year, campaign_name, campaign_cost, count(DISTINCT order_id) AS n_orders,
           CAST(sum(gross_amount) * 100 AS HUGEINT) AS rev_cents,
           count(DISTINCT order_id) FILTER (WHERE availed) AS n_converted,
           CAST(campaign_cost * 100 AS HUGEINT) AS cost_cents
    FROM rows GROUP BY month_year, campaign_name, campaign_cost
)
SELECT month_year, campaign_name, campaign_cost, CAST(n_orders AS BIGINT) AS monthly_orders,
       CAST(rev_cents / 100 AS DECIMAL(24,2)) AS monthly_revenue, CAST(campaign_cost AS DECIMAL(16,2)) AS avg_monthly_cost,
       {_half_up("rev_cents", "cost_cents", 2, "DECIMAL(18,2)")} AS monthly_roas,
       {_half_up("n_converted * 100", "n_orders", 2, "DECIMAL(7,2)")} AS monthly_conversion_rate,
       CAST((rev_cents - cost_cents) / 100 AS DECIMAL(24,2)) AS monthly_profit,
       date_trunc('quarter', month_year)::DATE AS quarter_year, CAST(year(month_year) AS INTEGER) AS year
FROM g
"""

CAMPAIGN_EFFECTIVENESS_SQL = _STAR + f""",
booked AS (SELECT campaign_key, CAST(round(campaign_cost * 0.8, 2) AS DECIMAL(12,2)) AS cost_amount
           FROM costed WHERE campaign_cost > 0),
rows AS (
    SELECT k.campaign_name, k.campaign_description, k.campaign_cost,
           CAST(COALESCE(b.cost_amount, 0) AS DECIMAL(22,2)) AS detailed_cost, p.order_id, p.availed,
           COALESCE(f.gross_amount, 0) AS revenue
    FROM perf p JOIN costed k ON k.campaign_key = p.campaign_key
    LEFT JOIN booked b ON b.campaign_key = k.campaign_key
    LEFT JOIN fact_orders f ON f.order_id = p.order_id
),
g AS (
    SELECT campaign_name, campaign_description, campaign_cost, detailed_cost, count(DISTINCT order_id) AS n_orders,
           count(*) FILTER (WHERE availed) AS n_availed, count(*) AS n_rows,
           CAST(sum(revenue) * 100 AS HUGEINT) AS rev_cents, CAST(campaign_cost * 100 AS HUGEINT) AS c_cents,
           CAST(detailed_cost * 100 AS HUGEINT) AS d_cents
    FROM rows GROUP BY campaign_name, campaign_description, campaign_cost, detailed_cost
)
SELECT campaign_name, campaign_description, campaign_cost, detailed_cost, CAST(n_orders AS BIGINT) AS total_orders,
       CAST(n_availed AS BIGINT) AS campaigns_availed,
       {_half_up("n_availed * 100", "n_rows", 2, "DECIMAL(7,2)")} AS avail_rate,
       CAST(rev_cents / 100 AS DECIMAL(24,2)) AS total_revenue,
       CASE WHEN c_cents > 0 THEN {_half_up("rev_cents", "c_cents", 2, "DECIMAL(18,2)")} END AS roas_basic,
       CASE WHEN d_cents > 0 THEN {_half_up("rev_cents", "d_cents", 2, "DECIMAL(18,2)")} END AS roas_detailed,
       CAST(CASE WHEN c_cents > 0 THEN (rev_cents - c_cents) / 100 ELSE 0 END AS DECIMAL(24,2)) AS campaign_profit,
       CASE WHEN c_cents > 0 THEN {_half_up("(rev_cents - c_cents) * 100", "c_cents", 2, "DECIMAL(18,2)")} END
           AS profit_margin_pct
FROM g
"""

FACT_SALES_LEGACY_SQL = "WITH" + _HEADERS + "," + _CALENDAR + "," + _DIMENSIONS + "," + _FACT + """,
line_ranked AS (
    SELECT order_id, price, TRY_CAST(NULLIF(regexp_replace(quantity, '[^0-9]', '', 'g'), '') AS BIGINT) AS qty,
           row_number() OVER (PARTITION BY order_id ORDER BY price ASC NULLS LAST,
               TRY_CAST(NULLIF(regexp_replace(quantity, '[^0-9]', '', 'g'), '') AS BIGINT) ASC NULLS LAST) AS rn
    FROM line_prices WHERE order_id IS NOT NULL
),
legacy AS (
    SELECT h.order_id,
           CASE WHEN regexp_full_match(h.user_id, 'USER[0-9]+') THEN TRY_CAST(substr(h.user_id, 5) AS INTEGER) END AS cust_no,
           TRY_CAST(regexp_extract(p.first_product_id, 'PRODUCT([0-9]+)', 1) AS INTEGER) AS prod_no,
           CASE WHEN regexp_full_match(a.merchant_id, 'MERCHANT[0-9]+') THEN TRY_CAST(substr(a.merchant_id, 9) AS INTEGER) END AS merch_no,
           CASE WHEN regexp_full_match(a.staff_id, 'STAFF[0-9]+') THEN TRY_CAST(substr(a.staff_id, 6) AS INTEGER) END AS staff_no,
           TRY_CAST(regexp_extract(t.campaign_id, '[0-9]+') AS INTEGER) AS camp_no,
           h.transaction_date, CAST(COALESCE(l.qty, 1) AS INTEGER) AS quantity,
           CAST(COALESCE(l.price, 0) AS DECIMAL(10,2)) AS price,
           d.order_id IS NOT NULL AS has_delay, d.delay_in_days
    FROM hdr h
    LEFT JOIN line_ranked l ON l.order_id = h.order_id AND l.rn = 1
    LEFT JOIN prods p ON p.order_id = h.order_id
    LEFT JOIN assign a ON a.order_id = h.order_id
    LEFT JOIN touch t ON t.order_id = h.order_id
    LEFT JOIN delay d ON d.order_id = h.order_id
)
SELECT x.order_id, COALESCE(dc.customer_key, -1) AS customer_key, COALESCE(dp.product_key, -1) AS product_key,
       COALESCE(dm.merchant_key, -1) AS merchant_key, COALESCE(ds.staff_key, -1) AS staff_key,
       COALESCE(dk.campaign_key, -1) AS campaign_key, COALESCE(c.date_key, -1) AS order_date_key,
       x.quantity, x.price, CAST(x.price * x.quantity AS DECIMAL(14,2)) AS total_amount,
       CAST(0 AS DECIMAL(14,2)) AS discount_amount, CAST(x.price * x.quantity AS DECIMAL(14,2)) AS net_amount,
       CASE WHEN NOT x.has_delay THEN NULL WHEN x.delay_in_days <= 3 THEN TRUE ELSE FALSE END AS on_time_delivery
FROM legacy x
LEFT JOIN dim_customer dc ON dc.customer_id = x.cust_no
LEFT JOIN dim_product dp ON dp.product_id = x.prod_no
LEFT JOIN dim_merchant dm ON dm.merchant_id = x.merch_no
LEFT JOIN dim_staff ds ON ds.staff_id = x.staff_no
LEFT JOIN dim_campaign dk ON dk.campaign_id = x.camp_no
LEFT JOIN cal c ON c.full_date = x.transaction_date
"""

INVALID_ID_REPORT_SQL = """
WITH ids AS (
    SELECT 'customer_profiles.user_id' AS column_name, user_id AS v, 'USER' AS prefix FROM customer_profiles
    UNION ALL SELECT 'customer_jobs.user_id', user_id, 'USER' FROM customer_jobs
    UNION ALL SELECT 'order_headers.user_id', user_id, 'USER' FROM order_headers
    UNION ALL SELECT 'product_catalog.product_id', product_id, 'PRODUCT' FROM product_catalog
    UNION ALL SELECT 'line_products.product_id', product_id, 'PRODUCT' FROM line_products
    UNION ALL SELECT 'merchant_registry.merchant_id', merchant_id, 'MERCHANT' FROM merchant_registry
    UNION ALL SELECT 'order_assignments.merchant_id', merchant_id, 'MERCHANT' FROM order_assignments
    UNION ALL SELECT 'staff_roster.staff_id', staff_id, 'STAFF' FROM staff_roster
    UNION ALL SELECT 'order_assignments.staff_id', staff_id, 'STAFF' FROM order_assignments
),
flagged AS (
    SELECT column_name, v, regexp_full_match(v, prefix || '[0-9]+')
           AND TRY_CAST(substr(v, length(prefix) + 1) AS INTEGER) IS NOT NULL AS valid
    FROM ids
)
SELECT column_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS null_ids,
       CAST(count(*) FILTER (WHERE v IS NOT NULL AND NOT valid) AS BIGINT) AS invalid_ids,
       CAST(count(*) FILTER (WHERE valid) AS BIGINT) AS valid_ids,
       CAST(count(DISTINCT v) FILTER (WHERE v IS NOT NULL AND NOT valid) AS BIGINT) AS distinct_invalid
FROM flagged GROUP BY column_name
"""


_WAREHOUSE = "WITH" + _HEADERS + "," + _CALENDAR + "," + _DIMENSIONS + "," + _FACT

DAILY_SALES_GROSS_SQL = _WAREHOUSE + f""",
g AS (
    SELECT c.full_date, count(DISTINCT f.order_id) AS n_orders, count(DISTINCT f.customer_key) AS n_customers,
           CAST(sum(f.gross_amount) * 100 AS HUGEINT) AS rev_cents, sum(f.quantity) AS qty
    FROM fact_orders f JOIN cal c ON c.date_key = f.order_date_key
    WHERE c.full_date >= DATE '2020-01-01'
    GROUP BY c.full_date
)
SELECT full_date, CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
       CAST(n_orders AS BIGINT) AS daily_orders, CAST(n_customers AS BIGINT) AS daily_customers,
       CAST(rev_cents / 100 AS DECIMAL(24,2)) AS daily_revenue,
       {_half_up("rev_cents", "n_orders * 100", 2, "DECIMAL(16,2)")} AS avg_order_value,
       CAST(qty AS BIGINT) AS daily_quantity_sold
FROM g
"""

ORDERS_WITH_DIMENSIONS_SQL = _WAREHOUSE + """
SELECT f.order_id, f.quantity, f.unit_price, f.gross_amount, f.discount_amount, f.gross_amount AS net_amount,
       f.availed, f.delivery_status, f.logistics_provider, f.processing_time_hours, f.on_time_delivery,
       od.full_date AS order_date, CAST(year(od.full_date) AS INTEGER) AS order_year,
       CAST(month(od.full_date) AS INTEGER) AS order_month, strftime(od.full_date, '%B') AS order_month_name,
       CAST(quarter(od.full_date) AS INTEGER) AS order_quarter, strftime(od.full_date, '%A') AS order_day_name,
       ad.full_date AS estimated_arrival_date, CAST(year(ad.full_date) AS INTEGER) AS arrival_year,
       CAST(month(ad.full_date) AS INTEGER) AS arrival_month, strftime(ad.full_date, '%B') AS arrival_month_name,
       dc.customer_id, dc.name AS customer_name, dc.job_title, dc.job_level,
       dp.product_id, dp.product_name, dp.product_type, dp.price AS product_base_price,
       dm.merchant_id, dm.merchant_name, ds.staff_id, ds.staff_name, CAST(NULL AS VARCHAR) AS staff_role,
       dk.campaign_id, dk.campaign_name, dk.campaign_description, dk.discount AS campaign_discount
FROM fact_orders f
LEFT JOIN cal od ON od.date_key = f.order_date_key
LEFT JOIN cal ad ON ad.date_key = f.estimated_arrival_key
LEFT JOIN dim_customer dc ON dc.customer_key = f.customer_key
LEFT JOIN dim_product dp ON dp.product_key = f.product_key
LEFT JOIN dim_merchant dm ON dm.merchant_key = f.merchant_key
LEFT JOIN dim_staff ds ON ds.staff_key = f.staff_key
LEFT JOIN dim_campaign dk ON dk.campaign_key = f.campaign_key
"""

FACT_LOAD_SUMMARY_SQL = _WAREHOUSE + f""",
s AS (
    SELECT count(*) AS n, count(DISTINCT order_id) AS n_orders, count(DISTINCT order_date_key) AS n_dates,
           count(DISTINCT customer_key) AS n_customers, count(DISTINCT merchant_key) AS n_merchants,
           count(*) FILTER (WHERE on_time_delivery) AS n_on_time
    FROM fact_orders
)
SELECT CAST(n AS BIGINT) AS total_rows, CAST(n_orders AS BIGINT) AS distinct_orders,
       CAST(n_dates AS BIGINT) AS distinct_dates, CAST(n_customers AS BIGINT) AS distinct_customers,
       CAST(n_merchants AS BIGINT) AS distinct_merchants, CAST(n_on_time AS BIGINT) AS on_time_count,
       {_half_up("n_on_time * 100", "n", 2, "DECIMAL(7,2)")} AS on_time_pct,
       TIMESTAMP '2024-06-30 00:00:00' AS oldest_update, TIMESTAMP '2024-06-30 00:00:00' AS newest_update
FROM s
"""

RUN_METRICS_SQL = _WAREHOUSE + """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM dim_customer) AS total_customers,
       (SELECT CAST(count(*) AS BIGINT) FROM dim_customer) AS active_customers,
       (SELECT CAST(count(*) AS BIGINT) FROM dim_product) AS total_products,
       (SELECT CAST(count(*) AS BIGINT) FROM dim_merchant) AS total_merchants,
       (SELECT CAST(count(*) AS BIGINT) FROM fact_orders) AS total_orders,
       (SELECT CAST(COALESCE(sum(gross_amount), 0) AS DECIMAL(24,2)) FROM fact_orders) AS total_revenue,
       (SELECT CAST(count(*) AS BIGINT) FROM fact_orders f JOIN cal c ON c.date_key = f.order_date_key
        WHERE c.full_date = DATE '2024-06-30') AS todays_orders
"""

CHECK_FOREIGN_KEYS_SQL = _WAREHOUSE + """,
rel AS (
    SELECT 'customer_key' AS column_name, f.customer_key AS k, f.customer_key IN (SELECT customer_key FROM dim_customer) AS found FROM fact_orders f
    UNION ALL SELECT 'product_key', f.product_key, f.product_key IN (SELECT product_key FROM dim_product) FROM fact_orders f
    UNION ALL SELECT 'merchant_key', f.merchant_key, f.merchant_key IN (SELECT merchant_key FROM dim_merchant) FROM fact_orders f
    UNION ALL SELECT 'staff_key', f.staff_key, f.staff_key IN (SELECT staff_key FROM dim_staff) FROM fact_orders f
    UNION ALL SELECT 'campaign_key', f.campaign_key, f.campaign_key IN (SELECT campaign_key FROM dim_campaign) FROM fact_orders f
    UNION ALL SELECT 'order_date_key', f.order_date_key, f.order_date_key IN (SELECT date_key FROM cal) FROM fact_orders f
    UNION ALL SELECT 'estimated_arrival_key', f.estimated_arrival_key, f.estimated_arrival_key IN (SELECT date_key FROM cal) FROM fact_orders f
)
SELECT column_name, CAST(count(*) FILTER (WHERE k IS NOT NULL AND NOT found) AS BIGINT) AS orphan_count,
       CAST(count(*) FILTER (WHERE k IS NULL) AS BIGINT) AS null_count,
       count(*) FILTER (WHERE k IS NOT NULL AND NOT found) = 0 AS passed,
       CASE WHEN count(*) FILTER (WHERE k IS NOT NULL AND NOT found) = 0 THEN NULL ELSE 'CRITICAL' END AS severity
FROM rel GROUP BY column_name
"""

COUNT_DUPLICATE_ROWS_SQL = """
WITH t AS (
    SELECT 'product_catalog' AS table_name, (SELECT count(*) FROM product_catalog) AS n,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM product_catalog)) AS d
    UNION ALL SELECT 'merchant_registry', (SELECT count(*) FROM merchant_registry), (SELECT count(*) FROM (SELECT DISTINCT * FROM merchant_registry))
    UNION ALL SELECT 'staff_roster', (SELECT count(*) FROM staff_roster), (SELECT count(*) FROM (SELECT DISTINCT * FROM staff_roster))
    UNION ALL SELECT 'campaign_catalog', (SELECT count(*) FROM campaign_catalog), (SELECT count(*) FROM (SELECT DISTINCT * FROM campaign_catalog))
    UNION ALL SELECT 'customer_profiles', (SELECT count(*) FROM customer_profiles), (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_profiles))
    UNION ALL SELECT 'customer_jobs', (SELECT count(*) FROM customer_jobs), (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_jobs))
    UNION ALL SELECT 'order_headers', (SELECT count(*) FROM order_headers), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_headers))
    UNION ALL SELECT 'line_prices', (SELECT count(*) FROM line_prices), (SELECT count(*) FROM (SELECT DISTINCT * FROM line_prices))
    UNION ALL SELECT 'line_products', (SELECT count(*) FROM line_products), (SELECT count(*) FROM (SELECT DISTINCT * FROM line_products))
    UNION ALL SELECT 'order_assignments', (SELECT count(*) FROM order_assignments), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_assignments))
    UNION ALL SELECT 'campaign_touches', (SELECT count(*) FROM campaign_touches), (SELECT count(*) FROM (SELECT DISTINCT * FROM campaign_touches))
    UNION ALL SELECT 'delivery_delays', (SELECT count(*) FROM delivery_delays), (SELECT count(*) FROM (SELECT DISTINCT * FROM delivery_delays))
)
SELECT table_name, CAST(n AS BIGINT) AS row_count, CAST(d AS BIGINT) AS distinct_rows,
       CAST(n - d AS BIGINT) AS duplicate_rows
FROM t
"""

ROAS_TRENDS_SQL = _STAR + f""",
rows AS (
    SELECT date_trunc('month', c.full_date)::DATE AS month_year, k.campaign_name, k.campaign_cost, f.order_id,
           f.gross_amount
    FROM fact_orders f JOIN perf p ON p.order_id = f.order_id JOIN costed k ON k.campaign_key = p.campaign_key
    JOIN cal c ON c.date_key = f.order_date_key
    WHERE k.campaign_cost > 0
),
m AS (
    SELECT month_year, campaign_name, campaign_cost, count(DISTINCT order_id) AS n_orders,
           CAST(sum(gross_amount) * 100 AS HUGEINT) AS rev_cents, CAST(campaign_cost * 100 AS HUGEINT) AS cost_cents
    FROM rows GROUP BY month_year, campaign_name, campaign_cost
),
r AS (
    SELECT *, CAST(sign(rev_cents) * ((2 * abs(rev_cents) * 100 + cost_cents) // (2 * cost_cents)) AS BIGINT) AS roas_c
    FROM m
),
w AS (
    SELECT *, lag(roas_c) OVER (PARTITION BY campaign_name ORDER BY month_year, campaign_cost) AS prev_c,
           sum(roas_c) OVER (PARTITION BY campaign_name ORDER BY month_year, campaign_cost
                             ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS sum3,
           count(*) OVER (PARTITION BY campaign_name ORDER BY month_year, campaign_cost
                          ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS n3
    FROM r
)
SELECT month_year, campaign_name, CAST(roas_c / 100 AS DECIMAL(18,2)) AS monthly_roas,
       CAST(rev_cents / 100 AS DECIMAL(24,2)) AS monthly_revenue, CAST(n_orders AS BIGINT) AS monthly_orders,
       {_half_up("sum3", "n3 * 100", 2, "DECIMAL(18,2)")} AS roas_3month_avg,
       CAST((roas_c - prev_c) / 100 AS DECIMAL(18,2)) AS roas_mom_change,
       CASE WHEN prev_c > 0 THEN {_half_up("(roas_c - prev_c) * 100", "prev_c", 1, "DECIMAL(18,1)")} END
           AS roas_mom_pct_change,
       CASE WHEN roas_c >= 2000 THEN 'Excellent' WHEN roas_c >= 1000 THEN 'Good' WHEN roas_c >= 500 THEN 'Fair'
            WHEN roas_c >= 100 THEN 'Poor' ELSE 'Very Poor' END AS performance_level
FROM w
"""


# The effectiveness query split into its CTEs and its final SELECT, so other
# queries can use it as a CTE named ``eff``.
_EFF_CTES, _EFF_SELECT = CAMPAIGN_EFFECTIVENESS_SQL.replace(_STAR, "", 1).split(
    "\nSELECT campaign_name, campaign_description", 1)
_EFF = _EFF_CTES + ",\neff AS (SELECT campaign_name, campaign_description" + _EFF_SELECT + ")"

CAMPAIGN_ROAS_SQL = _STAR + _EFF + """
SELECT e.campaign_name, e.total_orders, e.campaigns_availed, e.avail_rate, e.total_revenue,
       CAST(COALESCE(m.campaign_cost, 0) AS DECIMAL(12,2)) AS campaign_cost,
       CASE WHEN COALESCE(m.campaign_cost, 0) > 0 THEN CAST(CAST(sign(CAST(e.total_revenue * 100 AS HUGEINT))
            * ((2 * abs(CAST(e.total_revenue * 100 AS HUGEINT)) * 100 + CAST(m.campaign_cost * 100 AS HUGEINT))
               // (2 * CAST(m.campaign_cost * 100 AS HUGEINT))) AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) END AS roas,
       CAST(CASE WHEN COALESCE(m.campaign_cost, 0) > 0 THEN e.total_revenue - m.campaign_cost ELSE 0 END
            AS DECIMAL(24,2)) AS campaign_profit,
       CASE WHEN COALESCE(m.campaign_cost, 0) <= 0 THEN 'No Cost Data'
            WHEN e.total_revenue >= 3 * m.campaign_cost THEN 'Excellent (3x+)'
            WHEN e.total_revenue >= 2 * m.campaign_cost THEN 'Good (2-3x)'
            WHEN e.total_revenue >= m.campaign_cost THEN 'Break-even (1-2x)'
            ELSE 'Poor (<1x)' END AS performance_rating
FROM eff e LEFT JOIN costed m ON m.campaign_name = e.campaign_name
"""

CAMPAIGN_PROFITABILITY_SQL = _STAR + _EFF + """
SELECT campaign_name, total_revenue, campaign_cost, roas_basic AS roas, campaign_profit, profit_margin_pct,
       CASE WHEN roas_basic IS NULL THEN 'No Data' WHEN roas_basic >= 3 THEN 'Excellent (3x+)'
            WHEN roas_basic >= 2 THEN 'Good (2-3x)' WHEN roas_basic >= 1 THEN 'Break-even (1-2x)'
            ELSE 'Poor (<1x)' END AS performance_rating,
       CASE WHEN profit_margin_pct IS NULL THEN 'No Data' WHEN profit_margin_pct >= 200 THEN 'Highly Profitable'
            WHEN profit_margin_pct >= 100 THEN 'Profitable' WHEN profit_margin_pct >= 0 THEN 'Marginal'
            ELSE 'Loss' END AS profitability_status
FROM eff WHERE campaign_cost > 0
"""

DIMENSION_LOAD_SUMMARY_SQL = "WITH" + _CALENDAR + "," + _DIMENSIONS + """
SELECT 'dim_customer' AS table_name, CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) AS BIGINT) AS current_rows,
       CAST(NULL AS DATE) AS first_date, CAST(NULL AS DATE) AS last_date FROM dim_customer
UNION ALL SELECT 'dim_product', count(*), count(*), NULL, NULL FROM dim_product
UNION ALL SELECT 'dim_merchant', count(*), count(*), NULL, NULL FROM dim_merchant
UNION ALL SELECT 'dim_staff', count(*), count(*), NULL, NULL FROM dim_staff
UNION ALL SELECT 'dim_campaign', count(*), count(*), NULL, NULL FROM dim_campaign
UNION ALL SELECT 'dim_date', count(*), count(*), min(full_date), max(full_date) FROM cal
"""

CHECK_DUPLICATE_KEYS_SQL = "WITH" + _CALENDAR + "," + _DIMENSIONS + """,
keys AS (
    SELECT 'dim_customer' AS table_name, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS k FROM dim_customer
    UNION ALL SELECT 'dim_product', 'product_id', CAST(product_id AS VARCHAR) FROM dim_product
    UNION ALL SELECT 'dim_merchant', 'merchant_id', CAST(merchant_id AS VARCHAR) FROM dim_merchant
    UNION ALL SELECT 'dim_staff', 'staff_id', CAST(staff_id AS VARCHAR) FROM dim_staff
    UNION ALL SELECT 'dim_campaign', 'campaign_id', CAST(campaign_id AS VARCHAR) FROM dim_campaign
    UNION ALL SELECT 'dim_date', 'date_key', CAST(date_key AS VARCHAR) FROM cal
    UNION ALL SELECT 'order_headers', 'order_id', order_id FROM order_headers
    UNION ALL SELECT 'customer_profiles', 'user_id', user_id FROM customer_profiles
    UNION ALL SELECT 'customer_jobs', 'user_id', user_id FROM customer_jobs
    UNION ALL SELECT 'product_catalog', 'product_id', product_id FROM product_catalog
    UNION ALL SELECT 'merchant_registry', 'merchant_id', merchant_id FROM merchant_registry
    UNION ALL SELECT 'staff_roster', 'staff_id', staff_id FROM staff_roster
    UNION ALL SELECT 'campaign_catalog', 'campaign_id', campaign_id FROM campaign_catalog
    UNION ALL SELECT 'order_assignments', 'order_id', order_id FROM order_assignments
    UNION ALL SELECT 'campaign_touches', 'order_id', order_id FROM campaign_touches
    UNION ALL SELECT 'delivery_delays', 'order_id', order_id FROM delivery_delays
),
per_key AS (SELECT table_name, column_name, k, count(*) AS n FROM keys WHERE k IS NOT NULL
            GROUP BY table_name, column_name, k),
tables AS (SELECT DISTINCT table_name, column_name FROM keys)
SELECT t.table_name, t.column_name,
       CAST(count(p.k) FILTER (WHERE p.n > 1) AS BIGINT) AS repeated_keys,
       CAST(COALESCE(sum(p.n - 1) FILTER (WHERE p.n > 1), 0) AS BIGINT) AS surplus_rows,
       count(p.k) FILTER (WHERE p.n > 1) = 0 AS passed,
       CASE WHEN count(p.k) FILTER (WHERE p.n > 1) = 0 THEN NULL ELSE 'HIGH' END AS severity
FROM tables t LEFT JOIN per_key p ON p.table_name = t.table_name AND p.column_name = t.column_name
GROUP BY t.table_name, t.column_name
"""

PREVIEW_LATEST_ORDERS_SQL = _WAREHOUSE + """
SELECT f.order_id, c.full_date AS order_date, f.customer_key, f.gross_amount AS net_amount, f.delivery_status
FROM fact_orders f LEFT JOIN cal c ON c.date_key = f.order_date_key
ORDER BY c.full_date DESC NULLS LAST, f.order_id DESC
LIMIT 20
"""


_MONTHLY_CTES, _MONTHLY_SELECT = MONTHLY_ROAS_SQL.split("\nSELECT month_year, campaign_name, campaign_cost,", 1)

MONTHLY_ROAS_BASIC_SQL = _MONTHLY_CTES + """,
full_monthly AS (SELECT month_year, campaign_name, campaign_cost,""" + _MONTHLY_SELECT + """)
SELECT month_year, campaign_name, campaign_cost, monthly_orders, monthly_revenue, avg_monthly_cost, monthly_roas
FROM full_monthly
"""

_TABLE_COUNTS = _WAREHOUSE + """,
counts AS (
    SELECT 'dim_date' AS table_name, (SELECT count(*) FROM cal) AS row_count
    UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM dim_customer)
    UNION ALL SELECT 'dim_product', (SELECT count(*) FROM dim_product)
    UNION ALL SELECT 'dim_merchant', (SELECT count(*) FROM dim_merchant)
    UNION ALL SELECT 'dim_staff', (SELECT count(*) FROM dim_staff)
    UNION ALL SELECT 'dim_campaign', (SELECT count(*) FROM dim_campaign)
    UNION ALL SELECT 'fact_orders', (SELECT count(*) FROM fact_orders)
)
"""

CHECK_ROW_COUNTS_SQL = _TABLE_COUNTS + """
SELECT table_name, CAST(row_count AS BIGINT) AS row_count, row_count >= 1 AS passed,
       CASE WHEN row_count >= 1 THEN NULL ELSE 'CRITICAL' END AS severity
FROM counts
"""

VALIDATE_STAR_SQL = _TABLE_COUNTS + """
SELECT table_name, CAST(row_count AS BIGINT) AS row_count, CASE WHEN row_count = 0 THEN 'WARNING' ELSE 'OK' END AS status
FROM counts WHERE table_name IN ('dim_customer', 'dim_product', 'dim_date', 'fact_orders')
"""

TABLE_ROW_COUNTS_SQL = _TABLE_COUNTS + """
SELECT 'warehouse' AS layer, table_name, CAST(row_count AS BIGINT) AS row_count FROM counts
UNION ALL SELECT 'staging', 'product_catalog', (SELECT count(*) FROM product_catalog)
UNION ALL SELECT 'staging', 'merchant_registry', (SELECT count(*) FROM merchant_registry)
UNION ALL SELECT 'staging', 'staff_roster', (SELECT count(*) FROM staff_roster)
UNION ALL SELECT 'staging', 'campaign_catalog', (SELECT count(*) FROM campaign_catalog)
UNION ALL SELECT 'staging', 'customer_profiles', (SELECT count(*) FROM customer_profiles)
UNION ALL SELECT 'staging', 'customer_jobs', (SELECT count(*) FROM customer_jobs)
UNION ALL SELECT 'staging', 'order_headers', (SELECT count(*) FROM order_headers)
UNION ALL SELECT 'staging', 'line_prices', (SELECT count(*) FROM line_prices)
UNION ALL SELECT 'staging', 'line_products', (SELECT count(*) FROM line_products)
UNION ALL SELECT 'staging', 'order_assignments', (SELECT count(*) FROM order_assignments)
UNION ALL SELECT 'staging', 'campaign_touches', (SELECT count(*) FROM campaign_touches)
UNION ALL SELECT 'staging', 'delivery_delays', (SELECT count(*) FROM delivery_delays)
"""

CHECK_NULLS_SQL = "WITH" + _CALENDAR + "," + _DIMENSIONS + """,
n AS (
    SELECT 'dim_customer' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS c FROM dim_customer
    UNION ALL SELECT 'dim_customer', 'name', count(*) FILTER (WHERE name IS NULL) FROM dim_customer
    UNION ALL SELECT 'dim_product', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM dim_product
    UNION ALL SELECT 'dim_product', 'product_name', count(*) FILTER (WHERE product_name IS NULL) FROM dim_product
    UNION ALL SELECT 'dim_merchant', 'merchant_id', count(*) FILTER (WHERE merchant_id IS NULL) FROM dim_merchant
    UNION ALL SELECT 'dim_staff', 'staff_id', count(*) FILTER (WHERE staff_id IS NULL) FROM dim_staff
    UNION ALL SELECT 'dim_campaign', 'campaign_id', count(*) FILTER (WHERE campaign_id IS NULL) FROM dim_campaign
    UNION ALL SELECT 'dim_campaign', 'campaign_name', count(*) FILTER (WHERE campaign_name IS NULL) FROM dim_campaign
    UNION ALL SELECT 'dim_date', 'date_key', count(*) FILTER (WHERE date_key IS NULL) FROM cal
    UNION ALL SELECT 'dim_date', 'full_date', count(*) FILTER (WHERE full_date IS NULL) FROM cal
)
SELECT table_name, column_name, CAST(c AS BIGINT) AS null_count, c = 0 AS passed,
       CASE WHEN c = 0 THEN NULL WHEN column_name LIKE '%\\_key' ESCAPE '\\' THEN 'CRITICAL' ELSE 'HIGH' END AS severity
FROM n
"""

STAGING_GATE_SQL = """
SELECT 'products' AS check_name, CAST(count(*) AS BIGINT) AS row_count,
       CASE WHEN count(*) = 0 THEN 'ERROR' ELSE 'OK' END AS severity, count(*) > 0 AS passed FROM product_catalog
UNION ALL SELECT 'customer_profiles', count(*), CASE WHEN count(*) = 0 THEN 'WARNING' ELSE 'OK' END, TRUE
FROM customer_profiles
UNION ALL SELECT 'orders', count(*), CASE WHEN count(*) = 0 THEN 'WARNING' ELSE 'OK' END, TRUE FROM order_headers
"""

# Name of each job -> its reference query.
REFERENCE_SQL = {
    "dedupe_order_headers": DEDUPE_ORDER_HEADERS_SQL,
    "order_line_rollup": ORDER_LINE_ROLLUP_SQL,
    "representative_product": REPRESENTATIVE_PRODUCT_SQL,
    "parse_prefixed_ids": PARSE_PREFIXED_IDS_SQL,
    "campaign_id_numbers": CAMPAIGN_ID_NUMBERS_SQL,
    "resolve_arrival_dates": RESOLVE_ARRIVAL_DATES_SQL,
    "delivery_metrics_by_order": DELIVERY_METRICS_BY_ORDER_SQL,
    "on_time_with_grace": ON_TIME_WITH_GRACE_SQL,
    "orphan_order_rows": ORPHAN_ORDER_ROWS_SQL,
    "dim_customer": DIM_CUSTOMER_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "dim_merchant": DIM_MERCHANT_SQL,
    "dim_staff": DIM_STAFF_SQL,
    "dim_campaign": DIM_CAMPAIGN_SQL,
    "fact_orders": FACT_ORDERS_SQL,
    "customer_segments": CUSTOMER_SEGMENTS_SQL,
    "merchant_performance": MERCHANT_PERFORMANCE_SQL,
    "daily_sales": DAILY_SALES_SQL,
    "fact_campaign_performance": FACT_CAMPAIGN_PERFORMANCE_SQL,
    "dashboard_summary": DASHBOARD_SUMMARY_SQL,
    "monthly_roas": MONTHLY_ROAS_SQL,
    "campaign_effectiveness": CAMPAIGN_EFFECTIVENESS_SQL,
    "fact_sales_legacy": FACT_SALES_LEGACY_SQL,
    "invalid_id_report": INVALID_ID_REPORT_SQL,
    "daily_sales_gross": DAILY_SALES_GROSS_SQL,
    "orders_with_dimensions": ORDERS_WITH_DIMENSIONS_SQL,
    "fact_load_summary": FACT_LOAD_SUMMARY_SQL,
    "run_metrics": RUN_METRICS_SQL,
    "check_foreign_keys": CHECK_FOREIGN_KEYS_SQL,
    "count_duplicate_rows": COUNT_DUPLICATE_ROWS_SQL,
    "roas_trends": ROAS_TRENDS_SQL,
    "campaign_roas": CAMPAIGN_ROAS_SQL,
    "campaign_profitability": CAMPAIGN_PROFITABILITY_SQL,
    "dimension_load_summary": DIMENSION_LOAD_SUMMARY_SQL,
    "check_duplicate_keys": CHECK_DUPLICATE_KEYS_SQL,
    "preview_latest_orders": PREVIEW_LATEST_ORDERS_SQL,
    "monthly_roas_basic": MONTHLY_ROAS_BASIC_SQL,
    "check_row_counts": CHECK_ROW_COUNTS_SQL,
    "validate_star": VALIDATE_STAR_SQL,
    "table_row_counts": TABLE_ROW_COUNTS_SQL,
    "check_nulls": CHECK_NULLS_SQL,
    "staging_gate": STAGING_GATE_SQL,
}
