"""DuckDB SQL stating what each warehouse query returns, used to test the
Spark plans. Every statement reads the raw tables registered under their own
names. Shared pieces are common table expressions; the as-of time is
2025-01-01 00:00:00 throughout.

Queries whose output is open by definition (ties in surrogate keys among a
customer's rows, approximate sketches, clustering, forecasts) have no entry.
"""

from __future__ import annotations

AS_OF = "TIMESTAMP '2025-01-01 00:00:00'"


def _int_date(c: str) -> str:
    return (f"CASE WHEN {c} <> 0 AND length(CAST({c} AS VARCHAR)) = 8 THEN "
            f"CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END")


def _fold(c: str) -> str:
    return f"upper(rtrim({c}, ' '))"


SCRUB = "chr(9) || chr(10) || chr(13) || chr(160)"

SILVER_CUSTOMERS_SQL = f"""
SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname,
       trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married'
            ELSE 'Unknown' END AS cst_marital_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male'
            ELSE 'Unknown' END AS cst_gndr,
       cst_create_date, {AS_OF} AS dwh_create_date
FROM (SELECT *, row_number() OVER (
        PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST,
        cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
        cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
      FROM crm_cust_info WHERE cst_id IS NOT NULL) t
WHERE rn = 1
"""

SILVER_PRODUCTS_SQL = f"""
SELECT prd_id, replace(substr(raw_key, 1, 5), '-', '_') AS cat_id, substr(raw_key, 7) AS prd_key,
       prd_nm, coalesce(prd_cost, 0) AS prd_cost,
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
            WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'Unknown' END AS prd_line,
       CAST(prd_start_dt AS DATE) AS prd_start_dt,
       CAST(lead(prd_start_dt) OVER (PARTITION BY raw_key
            ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST) AS DATE) - 1 AS prd_end_dt,
       {AS_OF} AS dwh_create_date
FROM (SELECT *, prd_key AS raw_key FROM crm_prd_info) t
"""

_AMOUNT_TARGET = "CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))"

SILVER_SALES_SQL = f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       {_int_date('sls_order_dt')} AS sls_order_dt,
       {_int_date('sls_ship_dt')} AS sls_ship_dt,
       {_int_date('sls_due_dt')} AS sls_due_dt,
       CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> {_AMOUNT_TARGET}
                 THEN {_AMOUNT_TARGET} ELSE sls_sales END AS INTEGER) AS sls_sales,
       sls_quantity,
       CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0
                 THEN CASE WHEN sls_quantity <> 0 THEN sls_sales // sls_quantity END
                 ELSE sls_price END AS INTEGER) AS sls_price,
       {AS_OF} AS dwh_create_date
FROM crm_sales_details
"""

SILVER_DEMOGRAPHICS_SQL = f"""
SELECT CASE WHEN upper(substr(cid, 1, 3)) = 'NAS' THEN substr(cid, 4) ELSE cid END AS cid,
       CASE WHEN bdate <= DATE '2025-01-01' THEN bdate END AS bdate,
       CASE rtrim(upper(translate(trim(gen, ' '), {SCRUB}, '')), ' ')
            WHEN 'F' THEN 'Female' WHEN 'FEMALE' THEN 'Female'
            WHEN 'M' THEN 'Male' WHEN 'MALE' THEN 'Male' ELSE 'Unknown' END AS gen,
       {AS_OF} AS dwh_create_date
FROM erp_cust_az12
"""

SILVER_LOCATIONS_SQL = f"""
SELECT replace(cid, '-', '') AS cid,
       CASE WHEN cntry IS NULL OR v = '' THEN 'Unknown'
            WHEN v IN ('DE', 'GERMANY') THEN 'Germany'
            WHEN v IN ('US', 'USA', 'UNITED STATES') THEN 'United States'
            WHEN v IN ('UK', 'GB', 'UNITED KINGDOM') THEN 'United Kingdom'
            WHEN v IN ('FR', 'FRA', 'FRANCE') THEN 'France'
            WHEN v = 'CANADA' THEN 'Canada'
            WHEN v = 'AUSTRALIA' THEN 'Australia '
            ELSE v END AS cntry,
       {AS_OF} AS dwh_create_date
FROM (SELECT *, upper(trim(translate(trim(cntry, ' '), {SCRUB}, ''), ' ')) AS v
      FROM erp_loc_a101) t
"""

SILVER_CATEGORIES_SQL = f"""
SELECT id, cat, subcat, maintenance, {AS_OF} AS dwh_create_date FROM erp_px_cat_g1v2
"""

SILVER_CTE = f"""
sc AS ({SILVER_CUSTOMERS_SQL}),
sp AS ({SILVER_PRODUCTS_SQL}),
ss AS ({SILVER_SALES_SQL}),
sd AS ({SILVER_DEMOGRAPHICS_SQL}),
sl AS ({SILVER_LOCATIONS_SQL}),
sk AS ({SILVER_CATEGORIES_SQL})
"""

DIM_CUSTOMER_SQL_BODY = f"""
SELECT row_number() OVER (ORDER BY c.cst_id) AS customer_key, c.cst_id AS customer_id,
       c.cst_key AS customer_number, c.cst_firstname AS first_name, c.cst_lastname AS last_name,
       l.cntry AS country, c.cst_marital_status AS marital_status,
       CASE WHEN c.cst_gndr <> 'Unknown' THEN c.cst_gndr ELSE coalesce(d.gen, 'Unknown') END AS gender,
       d.bdate AS birthdate, c.cst_create_date AS create_date
FROM sc c
LEFT JOIN sd d ON {_fold('c.cst_key')} = {_fold('d.cid')}
LEFT JOIN sl l ON {_fold('c.cst_key')} = {_fold('l.cid')}
"""

DIM_PRODUCT_SQL_BODY = f"""
SELECT row_number() OVER (ORDER BY p.prd_start_dt ASC NULLS FIRST, p.prd_id ASC NULLS FIRST) AS product_key,
       p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
       p.cat_id AS category_id, k.cat AS category, k.subcat AS subcategory, k.maintenance,
       p.prd_cost AS product_cost, p.prd_line AS product_line, p.prd_start_dt AS start_date
FROM sp p LEFT JOIN sk k ON {_fold('p.cat_id')} = {_fold('k.id')}
WHERE p.prd_end_dt IS NULL
"""

STAR_CTE = f"""{SILVER_CTE},
dc AS ({DIM_CUSTOMER_SQL_BODY}),
dp AS ({DIM_PRODUCT_SQL_BODY}),
star AS (
  SELECT s.sls_ord_num AS order_number, s.sls_order_dt AS order_date, s.sls_ship_dt AS ship_date,
         s.sls_due_dt AS due_date, s.sls_sales AS sales_amount, s.sls_quantity AS quantity,
         s.sls_price AS price, s.sls_cust_id, s.sls_prd_key, dc.*, dp.*
  FROM ss s
  LEFT JOIN dc ON s.sls_cust_id = dc.customer_id
  LEFT JOIN dp ON {_fold('s.sls_prd_key')} = {_fold('dp.product_number')})
"""


def _with_silver(select: str) -> str:
    return f"WITH {SILVER_CTE}\n{select}"


def _with_star(select: str) -> str:
    return f"WITH {STAR_CTE}\n{select}"


DIM_PRODUCT_SQL = _with_silver(f"SELECT * FROM ({DIM_PRODUCT_SQL_BODY}) t")

DIM_DATE_SQL = _with_silver("""
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS full_date,
       CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       CAST(isodow(d) AS INTEGER) AS day_of_week
FROM (SELECT sls_order_dt AS d FROM ss UNION SELECT sls_ship_dt FROM ss UNION SELECT sls_due_dt FROM ss) t
WHERE d IS NOT NULL
""")

FACT_SALES_AS_OF_VERSION_SQL = _with_silver("""
SELECT s.sls_ord_num AS order_number, s.sls_prd_key AS product_number, s.sls_cust_id AS customer_id,
       s.sls_order_dt AS order_date, s.sls_sales AS sales_amount, s.sls_quantity AS quantity,
       p.prd_id, p.cat_id, p.prd_cost, p.prd_line
FROM ss s LEFT JOIN sp p
  ON s.sls_prd_key = p.prd_key AND p.prd_start_dt <= s.sls_order_dt
 AND (p.prd_end_dt IS NULL OR s.sls_order_dt <= p.prd_end_dt)
""")

DERIVE_CATEGORY_IDS_SQL = """
SELECT prd_id, prd_key,
       array_to_string(list_slice(string_split(prd_key, '-'), 1, 2), '_') AS cat_id,
       CASE WHEN prd_key IS NOT NULL THEN
            coalesce(array_to_string(list_slice(string_split(prd_key, '-'), 3, 1000000), '-'), '')
       END AS product_number
FROM crm_prd_info
"""

# -- quality checks -----------------------------------------------------------

CHECK_CUSTOMER_IDS_SQL = _with_silver(
    "SELECT cst_id, count(*) AS row_count FROM sc GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL")
CHECK_CUSTOMER_KEY_SPACES_SQL = _with_silver(
    "SELECT cst_key FROM sc WHERE cst_key <> trim(cst_key, ' ')")
LIST_MARITAL_STATUS_SQL = _with_silver("SELECT DISTINCT cst_marital_status FROM sc")
CHECK_PRODUCT_IDS_SQL = (
    "SELECT prd_id, count(*) AS row_count FROM crm_prd_info GROUP BY prd_id "
    "HAVING count(*) > 1 OR prd_id IS NULL")
CHECK_PRODUCT_NAME_SPACES_SQL = _with_silver(
    "SELECT prd_id, prd_nm FROM sp WHERE prd_nm <> trim(prd_nm, ' ')")
CHECK_PRODUCT_COST_SQL = _with_silver(
    "SELECT prd_id, prd_cost FROM sp WHERE prd_cost < 0 OR prd_cost IS NULL")
LIST_PRODUCT_LINES_SQL = _with_silver("SELECT DISTINCT prd_line FROM sp")
CHECK_PRODUCT_DATE_ORDER_SQL = _with_silver("SELECT * FROM sp WHERE prd_end_dt < prd_start_dt")
CHECK_RAW_DUE_DATES_SQL = """
SELECT nullif(sls_due_dt, 0) AS sls_due_dt FROM crm_sales_details
WHERE sls_due_dt <= 0 OR length(CAST(sls_due_dt AS VARCHAR)) <> 8
   OR sls_due_dt > 20500101 OR sls_due_dt < 19000101
"""
CHECK_SALES_DATE_ORDER_SQL = _with_silver(
    "SELECT * FROM ss WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt")
CHECK_SALES_MEASURES_SQL = _with_silver("""
SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM ss
WHERE CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * sls_price
   OR sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
   OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
ORDER BY sls_sales NULLS FIRST, sls_quantity NULLS FIRST, sls_price NULLS FIRST
""")
CHECK_BIRTHDATES_SQL = _with_silver(
    f"SELECT DISTINCT bdate FROM sd WHERE bdate < DATE '1924-01-01' OR bdate > {AS_OF}")
LIST_ERP_GENDERS_SQL = _with_silver("SELECT DISTINCT gen FROM sd")
LIST_COUNTRIES_SQL = _with_silver("SELECT DISTINCT cntry FROM sl ORDER BY cntry NULLS FIRST")
CHECK_CATEGORY_SPACES_SQL = _with_silver("""
SELECT * FROM sk WHERE cat <> trim(cat, ' ') OR subcat <> trim(subcat, ' ')
   OR maintenance <> trim(maintenance, ' ')
""")
LIST_MAINTENANCE_SQL = _with_silver("SELECT DISTINCT maintenance FROM sk")
CHECK_SALES_DATE_CHAIN_SQL = _with_silver("""
SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_ship_dt, sls_due_dt,
       CASE WHEN sls_order_dt > sls_ship_dt THEN 'order_after_ship'
            WHEN sls_ship_dt > sls_due_dt THEN 'ship_after_due'
            ELSE 'order_after_due' END AS violation
FROM ss
WHERE sls_order_dt > sls_ship_dt OR sls_ship_dt > sls_due_dt OR sls_order_dt > sls_due_dt
""")
CHECK_OPEN_VERSIONS_SQL = _with_silver("""
SELECT cat_id, prd_key, count(*) AS versions, count(*) FILTER (WHERE prd_end_dt IS NULL) AS open_versions
FROM sp GROUP BY cat_id, prd_key HAVING count(*) FILTER (WHERE prd_end_dt IS NULL) <> 1
""")
CHECK_SURROGATE_KEYS_SQL = _with_star("""
SELECT dimension, rows, distinct_keys, min_key, max_key,
       rows = 0 OR (min_key = 1 AND max_key = rows AND distinct_keys = rows) AS gap_free
FROM (SELECT 'dim_customer' AS dimension, count(*) AS rows, count(DISTINCT customer_key) AS distinct_keys,
             min(customer_key) AS min_key, max(customer_key) AS max_key FROM dc
      UNION ALL
      SELECT 'dim_product', count(*), count(DISTINCT product_key), min(product_key), max(product_key)
      FROM dp) t
""")


def _count(sql_body: str) -> str:
    return f"(SELECT count(*) FROM ({sql_body}) q)"


_SUITE = [
    ("check_customer_ids", "crm_cust_info", "violation",
     "SELECT cst_id FROM sc GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL"),
    ("check_customer_key_spaces", "crm_cust_info", "violation",
     "SELECT cst_key FROM sc WHERE cst_key <> trim(cst_key, ' ')"),
    ("list_marital_status", "crm_cust_info", "listing", "SELECT DISTINCT cst_marital_status FROM sc"),
    ("check_product_ids", "crm_prd_info", "violation",
     "SELECT prd_id FROM crm_prd_info GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL"),
    ("check_product_name_spaces", "crm_prd_info", "violation",
     "SELECT prd_id FROM sp WHERE prd_nm <> trim(prd_nm, ' ')"),
    ("check_product_cost", "crm_prd_info", "violation",
     "SELECT prd_id FROM sp WHERE prd_cost < 0 OR prd_cost IS NULL"),
    ("list_product_lines", "crm_prd_info", "listing", "SELECT DISTINCT prd_line FROM sp"),
    ("check_product_date_order", "crm_prd_info", "violation",
     "SELECT prd_id FROM sp WHERE prd_end_dt < prd_start_dt"),
    ("check_raw_due_dates", "crm_sales_details", "violation",
     "SELECT sls_due_dt FROM crm_sales_details WHERE sls_due_dt <= 0 OR "
     "length(CAST(sls_due_dt AS VARCHAR)) <> 8 OR sls_due_dt > 20500101 OR sls_due_dt < 19000101"),
    ("check_sales_date_order", "crm_sales_details", "violation",
     "SELECT 1 FROM ss WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt"),
    ("check_sales_measures", "crm_sales_details", "violation",
     "SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM ss WHERE "
     "CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * sls_price OR sls_sales IS NULL "
     "OR sls_quantity IS NULL OR sls_price IS NULL OR sls_sales <= 0 OR sls_quantity <= 0 "
     "OR sls_price <= 0"),
    ("check_birthdates", "erp_cust_az12", "violation",
     f"SELECT DISTINCT bdate FROM sd WHERE bdate < DATE '1924-01-01' OR bdate > {AS_OF}"),
    ("list_erp_genders", "erp_cust_az12", "listing", "SELECT DISTINCT gen FROM sd"),
    ("list_countries", "erp_loc_a101", "listing", "SELECT DISTINCT cntry FROM sl"),
    ("check_category_spaces", "erp_px_cat_g1v2", "violation",
     "SELECT 1 FROM sk WHERE cat <> trim(cat, ' ') OR subcat <> trim(subcat, ' ') "
     "OR maintenance <> trim(maintenance, ' ')"),
    ("list_maintenance", "erp_px_cat_g1v2", "listing", "SELECT DISTINCT maintenance FROM sk"),
]

QUALITY_SUITE_SQL = _with_silver("SELECT check_name, table_name, kind, result_rows, "
                                 "CASE WHEN kind = 'violation' THEN result_rows = 0 END AS passed FROM (\n" +
                                 "\nUNION ALL\n".join(
                                     f"SELECT '{n}' AS check_name, '{t}' AS table_name, '{k}' AS kind, "
                                     f"{_count(b)} AS result_rows" for n, t, k, b in _SUITE) + "\n) t")

# -- reports over the star schema -----------------------------------------------

SALES_BY_COUNTRY_CATEGORY_SQL = _with_star("""
SELECT country, category, sum(sales_amount) AS revenue, sum(quantity) AS quantity,
       count(DISTINCT order_number) AS orders, count(*) AS lines
FROM star GROUP BY country, category
""")

SALES_BY_MONTH_SQL = _with_star("""
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       sum(sales_amount) AS revenue, sum(quantity) AS quantity,
       count(DISTINCT order_number) AS orders, count(DISTINCT customer_key) AS customers,
       count(*) AS lines
FROM star GROUP BY 1, 2
""")

REVENUE_ROLLUP_CATEGORY_SQL = _with_star("""
SELECT CASE grouping(category, subcategory) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS level,
       category, subcategory, sum(sales_amount) AS revenue, count(*) AS lines
FROM star GROUP BY ROLLUP (category, subcategory)
""")

SALES_PIVOT_COUNTRY_YEAR_SQL = _with_star(
    "SELECT country, " + ", ".join(
        f"coalesce(sum(sales_amount) FILTER (WHERE year(order_date) = {y}), 0) AS revenue_{y}"
        for y in range(2019, 2025)) +
    ", coalesce(sum(sales_amount) FILTER (WHERE order_date IS NULL OR year(order_date) NOT BETWEEN "
    "2019 AND 2024), 0) AS revenue_other FROM star GROUP BY country")

TOP_PRODUCTS_BY_CATEGORY_SQL = _with_star("""
SELECT category, product_key, product_number, revenue, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS rnk FROM (
    SELECT product_key, category, product_number, coalesce(sum(sales_amount), 0) AS revenue
    FROM star WHERE product_key IS NOT NULL GROUP BY product_key, category, product_number) a) b
WHERE rnk <= 10
""")

TOP_CUSTOMERS_BY_COUNTRY_SQL = _with_star("""
SELECT country, customer_id, revenue, orders, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY country ORDER BY revenue DESC) AS rnk FROM (
    SELECT country, customer_id, coalesce(sum(sales_amount), 0) AS revenue,
           count(DISTINCT order_number) AS orders
    FROM star WHERE customer_key IS NOT NULL GROUP BY country, customer_id) a) b
WHERE rnk <= 5
""")

ORDER_TOTALS_SQL = _with_silver("""
SELECT sls_ord_num, count(*) AS lines, sum(sls_quantity) AS quantity, sum(sls_sales) AS amount,
       min(sls_order_dt) AS first_order_date, max(sls_order_dt) AS last_order_date,
       count(DISTINCT sls_cust_id) AS customers
FROM ss GROUP BY sls_ord_num
""")

AVERAGE_ORDER_VALUE_BY_COUNTRY_SQL = _with_star("""
SELECT country, orders, revenue,
       CASE WHEN orders <> 0 THEN CAST(revenue AS DOUBLE) / orders END AS avg_order_value
FROM (SELECT country, count(DISTINCT order_number) AS orders, sum(sales_amount) AS revenue
      FROM star GROUP BY country) t
""")

PRODUCT_LINE_MIX_BY_YEAR_SQL = _with_star("""
SELECT year, product_line, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY year) <> 0
            THEN CAST(revenue AS DOUBLE) / sum(revenue) OVER (PARTITION BY year) END AS share
FROM (SELECT CAST(year(order_date) AS INTEGER) AS year, product_line,
             coalesce(sum(sales_amount), 0) AS revenue
      FROM star WHERE order_date IS NOT NULL GROUP BY 1, 2) t
""")

MAINTENANCE_REVENUE_SHARE_SQL = _with_star("""
SELECT maintenance, lines, revenue,
       CASE WHEN sum(revenue) OVER () <> 0 THEN CAST(revenue AS DOUBLE) / sum(revenue) OVER () END AS share
FROM (SELECT maintenance, count(*) AS lines, coalesce(sum(sales_amount), 0) AS revenue
      FROM star GROUP BY maintenance) t
""")

RUNNING_REVENUE_BY_COUNTRY_SQL = _with_star("""
SELECT country, year, month, revenue,
       sum(revenue) OVER (PARTITION BY country ORDER BY year, month
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue
FROM (SELECT country, CAST(year(order_date) AS INTEGER) AS year,
             CAST(month(order_date) AS INTEGER) AS month, coalesce(sum(sales_amount), 0) AS revenue
      FROM star WHERE order_date IS NOT NULL GROUP BY 1, 2, 3) t
""")

CATEGORY_GROWTH_MONTH_OVER_MONTH_SQL = _with_star("""
, m AS (SELECT category, CAST(year(order_date) AS INTEGER) AS year,
               CAST(month(order_date) AS INTEGER) AS month, coalesce(sum(sales_amount), 0) AS revenue
        FROM star WHERE order_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.category, a.year, a.month, a.revenue, b.revenue AS previous_revenue,
       CASE WHEN b.revenue <> 0 THEN CAST(a.revenue - b.revenue AS DOUBLE) / b.revenue END AS growth
FROM m a LEFT JOIN m b ON a.category IS NOT DISTINCT FROM b.category
 AND a.year * 12 + a.month - 1 = b.year * 12 + b.month
""")

SHIPPING_LEAD_TIMES_SQL = _with_star("""
SELECT product_line, CAST(year(order_date) AS INTEGER) AS year, count(*) AS lines,
       avg(ship_date - order_date) AS avg_days, CAST(min(ship_date - order_date) AS INTEGER) AS min_days,
       CAST(max(ship_date - order_date) AS INTEGER) AS max_days,
       count(*) FILTER (WHERE ship_date - order_date > 7) AS slow_lines
FROM star WHERE order_date IS NOT NULL AND ship_date IS NOT NULL GROUP BY 1, 2
""")

LATE_SHIPMENTS_SQL = _with_silver("""
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
       CAST(sls_ship_dt - sls_due_dt AS INTEGER) AS days_late
FROM ss WHERE sls_ship_dt > sls_due_dt
""")

NEW_CUSTOMERS_BY_MONTH_SQL = _with_star("""
SELECT CAST(year(create_date) AS INTEGER) AS year, CAST(month(create_date) AS INTEGER) AS month,
       count(DISTINCT customer_id) AS customers
FROM dc GROUP BY 1, 2
""")

COHORT_REVENUE_SQL = _with_star("""
SELECT CAST(year(create_date) AS INTEGER) AS cohort_year, CAST(month(create_date) AS INTEGER) AS cohort_month,
       CAST(year(order_date) AS INTEGER) AS order_year, count(DISTINCT customer_id) AS customers,
       count(DISTINCT order_number) AS orders, coalesce(sum(sales_amount), 0) AS revenue
FROM star WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2, 3
""")

REPEAT_PURCHASE_RATE_SQL = _with_star("""
SELECT country, buyers, repeat_buyers,
       CASE WHEN buyers <> 0 THEN CAST(repeat_buyers AS DOUBLE) / buyers END AS repeat_rate
FROM (SELECT country, count(*) FILTER (WHERE n >= 1) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers
      FROM (SELECT country, customer_id, count(DISTINCT order_number) AS n
            FROM star WHERE customer_key IS NOT NULL GROUP BY country, customer_id) a
      GROUP BY country) b
""")

CUSTOMERS_BY_DEMOGRAPHICS_SQL = _with_star("""
SELECT country, gender, age_band, count(DISTINCT customer_id) AS customers, count(*) AS rows
FROM (SELECT *, CASE WHEN birthdate IS NULL THEN 'unknown'
                     WHEN age < 25 THEN 'under 25' WHEN age < 35 THEN '25-34'
                     WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54'
                     WHEN age < 65 THEN '55-64' ELSE '65 and over' END AS age_band
      FROM (SELECT *, 2025 - year(birthdate) - CASE WHEN 1 < month(birthdate)
                 OR (1 = month(birthdate) AND 1 < day(birthdate)) THEN 1 ELSE 0 END AS age
            FROM dc) a) b
GROUP BY country, gender, age_band
""")

PRODUCTS_WITHOUT_SALES_SQL = _with_star("""
SELECT product_key, product_number, category, start_date FROM dp
WHERE product_key NOT IN (SELECT product_key FROM star WHERE product_key IS NOT NULL)
""")

CUSTOMERS_WITHOUT_SALES_SQL = _with_star("""
SELECT DISTINCT customer_id, customer_number, create_date FROM dc
WHERE customer_id NOT IN (SELECT sls_cust_id FROM ss WHERE sls_cust_id IS NOT NULL)
""")

ORPHAN_SALES_REPORT_SQL = _with_star("""
SELECT case_name, count(*) AS lines, coalesce(sum(sales_amount), 0) AS revenue
FROM (SELECT *, CASE WHEN customer_key IS NULL AND product_key IS NULL THEN 'neither'
                     WHEN customer_key IS NULL THEN 'no_customer'
                     WHEN product_key IS NULL THEN 'no_product' END AS case_name FROM star) t
WHERE case_name IS NOT NULL GROUP BY case_name
""")


def _ri(name: str, child: str, key: str, parent: str) -> str:
    return f"""
SELECT '{name}' AS relationship, count(*) AS child_rows, count(*) FILTER (WHERE k IS NULL) AS null_keys,
       count(*) FILTER (WHERE hit) AS matched,
       count(*) FILTER (WHERE k IS NOT NULL AND hit IS NULL) AS unmatched
FROM (SELECT c.k, p.hit FROM (SELECT {key} AS k FROM {child}) c
      LEFT JOIN (SELECT DISTINCT pk, TRUE AS hit FROM ({parent}) x WHERE pk IS NOT NULL) p
      ON c.k = p.pk) t"""


REFERENTIAL_INTEGRITY_REPORT_SQL = _with_silver("\nUNION ALL\n".join([
    _ri("sales_customer", "ss", "sls_cust_id", "SELECT cst_id AS pk FROM sc"),
    _ri("sales_product", "ss", _fold("sls_prd_key"),
        f"SELECT {_fold('prd_key')} AS pk FROM sp WHERE prd_end_dt IS NULL"),
    _ri("product_category", "sp", _fold("cat_id"), f"SELECT {_fold('id')} AS pk FROM sk"),
    _ri("customer_demographics", "sc", _fold("cst_key"), f"SELECT {_fold('cid')} AS pk FROM sd"),
    _ri("customer_location", "sc", _fold("cst_key"), f"SELECT {_fold('cid')} AS pk FROM sl"),
]))

DUPLICATE_ERP_CUSTOMERS_SQL = _with_silver("""
SELECT 'demographics' AS source, cid, count(*) AS rows,
       count(DISTINCT {'b': bdate, 'g': gen}) AS distinct_values
FROM sd WHERE cid IS NOT NULL GROUP BY cid HAVING count(*) > 1
UNION ALL
SELECT 'locations', cid, count(*), count(DISTINCT {'c': cntry})
FROM sl WHERE cid IS NOT NULL GROUP BY cid HAVING count(*) > 1
""")

FACT_FANOUT_CHECK_SQL = _with_star("""
, g AS (SELECT o, p, c, sum(s) AS s, sum(f) AS f FROM (
          SELECT sls_ord_num AS o, sls_prd_key AS p, sls_cust_id AS c, 1 AS s, 0 AS f FROM ss
          UNION ALL
          SELECT order_number, sls_prd_key, sls_cust_id, 0, 1 FROM star) u GROUP BY o, p, c)
SELECT sum(s) AS sales_lines, sum(f) AS fact_rows, sum(f) - sum(s) AS extra_rows,
       count(*) FILTER (WHERE f > s) AS multiplied_lines FROM g
""")

SALES_BY_CUSTOMER_PROFILE_SQL = _with_star("""
SELECT gender, marital_status, count(DISTINCT customer_id) AS buyers,
       count(DISTINCT order_number) AS orders, coalesce(sum(sales_amount), 0) AS revenue
FROM star WHERE customer_key IS NOT NULL GROUP BY gender, marital_status
""")

FIRST_ORDER_LAG_SQL = _with_silver("""
SELECT CAST(year(c.cst_create_date) AS INTEGER) AS create_year, count(*) AS customers,
       count(f.first_dt) AS buyers, avg(f.first_dt - c.cst_create_date) AS avg_lag_days,
       count(*) FILTER (WHERE f.first_dt < c.cst_create_date) AS ordered_before_created
FROM sc c LEFT JOIN (SELECT sls_cust_id, min(sls_order_dt) AS first_dt FROM ss
                     WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL GROUP BY sls_cust_id) f
  ON c.cst_id = f.sls_cust_id
WHERE c.cst_create_date IS NOT NULL GROUP BY 1
""")

GROSS_MARGIN_BY_CATEGORY_SQL = _with_silver("""
, v AS (SELECT s.sls_sales AS sales_amount, s.sls_quantity AS quantity, p.prd_id, p.cat_id, p.prd_cost
        FROM ss s JOIN sp p ON s.sls_prd_key = p.prd_key AND p.prd_start_dt <= s.sls_order_dt
         AND (p.prd_end_dt IS NULL OR s.sls_order_dt <= p.prd_end_dt))
SELECT cat_id, lines, revenue, cost, revenue - cost AS margin,
       CASE WHEN revenue <> 0 THEN CAST(revenue - cost AS DOUBLE) / revenue END AS margin_pct
FROM (SELECT cat_id, count(*) AS lines, coalesce(sum(sales_amount), 0) AS revenue,
             sum(CAST(quantity AS BIGINT) * prd_cost) AS cost
      FROM v WHERE prd_id IS NOT NULL GROUP BY cat_id) t
""")

PRICE_CHANGE_HISTORY_SQL = _with_silver("""
SELECT prd_id, cat_id, prd_key, prd_start_dt, prd_cost,
       CAST(CASE WHEN prd_start_dt IS NULL THEN 1 ELSE rank() OVER (
            PARTITION BY cat_id, prd_key ORDER BY prd_start_dt ASC NULLS LAST) END AS INTEGER) AS version_no,
       lag(prd_cost) OVER (PARTITION BY cat_id, prd_key
                           ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST) AS previous_cost,
       CASE WHEN lag(prd_cost) OVER (PARTITION BY cat_id, prd_key
                                     ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST) <> 0
            THEN CAST(prd_cost - lag(prd_cost) OVER (PARTITION BY cat_id, prd_key
                      ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST) AS DOUBLE)
                 / lag(prd_cost) OVER (PARTITION BY cat_id, prd_key
                      ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST) END AS change_pct
FROM sp
""")

PRODUCT_CATEGORY_COVERAGE_SQL = _with_silver(f"""
SELECT coalesce(p.shown, c.id) AS cat_id, coalesce(p.versions, 0) AS versions,
       coalesce(p.current_products, 0) AS current_products, coalesce(c.present, FALSE) AS has_category,
       c.category
FROM (SELECT {_fold('cat_id')} AS k, min(cat_id) AS shown, count(*) AS versions,
             count(*) FILTER (WHERE prd_end_dt IS NULL) AS current_products FROM sp GROUP BY 1) p
FULL JOIN (SELECT {_fold('id')} AS k, min(id) AS id, min(cat) AS category, TRUE AS present
           FROM sk GROUP BY 1) c
  ON p.k IS NOT DISTINCT FROM c.k
""")

DUPLICATE_CRM_CUSTOMERS_SQL = """
SELECT a.cst_id, a.records, a.kept_create_date, b.n AS tied_latest, a.distinct_names
FROM (SELECT cst_id, count(*) AS records, max(cst_create_date) AS kept_create_date,
             count(DISTINCT {'f': cst_firstname, 'l': cst_lastname}) AS distinct_names
      FROM crm_cust_info WHERE cst_id IS NOT NULL GROUP BY cst_id HAVING count(*) > 1) a
JOIN (SELECT cst_id, cst_create_date, count(*) AS n FROM crm_cust_info
      WHERE cst_id IS NOT NULL GROUP BY cst_id, cst_create_date) b
  ON a.cst_id = b.cst_id AND a.kept_create_date IS NOT DISTINCT FROM b.cst_create_date
"""

RAW_DATE_DEFECTS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, defect, count(*) AS lines FROM (
  SELECT CASE WHEN {c} IS NULL THEN 'null' WHEN {c} = 0 THEN 'zero' WHEN {c} < 0 THEN 'negative'
              WHEN length(CAST({c} AS VARCHAR)) <> 8 THEN 'wrong_length'
              WHEN try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') IS NULL THEN 'not_a_date'
              WHEN {c} < 19000101 OR {c} > 20500101 THEN 'out_of_range' ELSE 'ok' END AS defect
  FROM crm_sales_details) t GROUP BY defect""" for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt"))

_REPAIRED_AMOUNT = (
    f"CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> {_AMOUNT_TARGET} "
    f"THEN {_AMOUNT_TARGET} ELSE sls_sales END AS INTEGER)")

REPAIRED_SALES_SUMMARY_SQL = f"""
WITH r AS (SELECT *, {_REPAIRED_AMOUNT} AS out_sales, {_int_date('sls_order_dt')} AS o,
                  {_int_date('sls_ship_dt')} AS sh, {_int_date('sls_due_dt')} AS du
           FROM crm_sales_details)
SELECT 'amount_recomputed' AS rule, count(*) FILTER (WHERE out_sales IS DISTINCT FROM sls_sales) AS lines FROM r
UNION ALL SELECT 'price_derived', count(*) FILTER (WHERE sls_price IS NULL OR sls_price <= 0) FROM r
UNION ALL SELECT 'order_date_nulled', count(*) FILTER (WHERE sls_order_dt IS NOT NULL AND o IS NULL) FROM r
UNION ALL SELECT 'ship_date_nulled', count(*) FILTER (WHERE sls_ship_dt IS NOT NULL AND sh IS NULL) FROM r
UNION ALL SELECT 'due_date_nulled', count(*) FILTER (WHERE sls_due_dt IS NOT NULL AND du IS NULL) FROM r
"""

RAW_COLUMNS = {
    "crm_cust_info": [("cst_id", False), ("cst_key", True), ("cst_firstname", True),
                      ("cst_lastname", True), ("cst_marital_status", True), ("cst_gndr", True),
                      ("cst_create_date", False)],
    "crm_prd_info": [("prd_id", False), ("prd_key", True), ("prd_nm", True), ("prd_cost", False),
                     ("prd_line", True), ("prd_start_dt", False), ("prd_end_dt", False)],
    "crm_sales_details": [("sls_ord_num", True), ("sls_prd_key", True), ("sls_cust_id", False),
                          ("sls_order_dt", False), ("sls_ship_dt", False), ("sls_due_dt", False),
                          ("sls_sales", False), ("sls_quantity", False), ("sls_price", False)],
    "erp_cust_az12": [("cid", True), ("bdate", False), ("gen", True)],
    "erp_loc_a101": [("cid", True), ("cntry", True)],
    "erp_px_cat_g1v2": [("id", True), ("cat", True), ("subcat", True), ("maintenance", True)],
}


def _profile(table: str, col: str, text: bool) -> str:
    blank = f"count(*) FILTER (WHERE trim({col}, ' ') = '')" if text else "CAST(NULL AS BIGINT)"
    pad = f"count(*) FILTER (WHERE {col} <> trim({col}, ' '))" if text else "CAST(NULL AS BIGINT)"
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS rows, "
            f"count(*) - count({col}) AS nulls, count(DISTINCT {col}) AS distinct_values, "
            f"{blank} AS blank, {pad} AS padded FROM {table}")


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile(t, c, text) for t, cols in RAW_COLUMNS.items() for c, text in cols)

RFM_SEGMENTS_SQL = _with_silver("""
, r AS (SELECT sls_cust_id, CAST(DATE '2025-01-01' - max(sls_order_dt) AS INTEGER) AS recency,
               count(DISTINCT sls_ord_num) AS frequency, coalesce(sum(sls_sales), 0) AS monetary
        FROM ss WHERE sls_cust_id IS NOT NULL GROUP BY sls_cust_id HAVING max(sls_order_dt) IS NOT NULL)
SELECT sls_cust_id, recency, frequency, monetary,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency DESC) - 1) / count(*) OVER ()) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency ASC) - 1) / count(*) OVER ()) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary ASC) - 1) / count(*) OVER ()) AS INTEGER) AS m_score
FROM r
""")

PRODUCT_PAIRS_IN_ORDERS_SQL = _with_silver("""
, b AS (SELECT DISTINCT sls_ord_num AS o, sls_prd_key AS p FROM ss
        WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL),
n AS (SELECT count(DISTINCT o) AS n FROM b),
item AS (SELECT p, count(*) AS c FROM b GROUP BY p),
pair AS (SELECT x.p AS product_a, y.p AS product_b, count(*) AS orders
         FROM b x JOIN b y ON x.o = y.o AND x.p < y.p GROUP BY 1, 2)
SELECT product_a, product_b, orders, CAST(orders AS DOUBLE) / n.n AS support,
       CAST(orders AS DOUBLE) / ia.c AS confidence_ab, CAST(orders AS DOUBLE) / ib.c AS confidence_ba
FROM pair, n, item ia, item ib
WHERE ia.p = product_a AND ib.p = product_b AND orders >= greatest(2, ceil(0.001 * n.n))
""")

ORACLE_SQL = {
    "silver_customers": SILVER_CUSTOMERS_SQL,
    "silver_products": SILVER_PRODUCTS_SQL,
    "silver_sales": SILVER_SALES_SQL,
    "silver_demographics": SILVER_DEMOGRAPHICS_SQL,
    "silver_locations": SILVER_LOCATIONS_SQL,
    "silver_categories": SILVER_CATEGORIES_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "dim_date": DIM_DATE_SQL,
    "fact_sales_as_of_version": FACT_SALES_AS_OF_VERSION_SQL,
    "derive_category_ids": DERIVE_CATEGORY_IDS_SQL,
    "check_customer_ids": CHECK_CUSTOMER_IDS_SQL,
    "check_customer_key_spaces": CHECK_CUSTOMER_KEY_SPACES_SQL,
    "list_marital_status": LIST_MARITAL_STATUS_SQL,
    "check_product_ids": CHECK_PRODUCT_IDS_SQL,
    "check_product_name_spaces": CHECK_PRODUCT_NAME_SPACES_SQL,
    "check_product_cost": CHECK_PRODUCT_COST_SQL,
    "list_product_lines": LIST_PRODUCT_LINES_SQL,
    "check_product_date_order": CHECK_PRODUCT_DATE_ORDER_SQL,
    "check_raw_due_dates": CHECK_RAW_DUE_DATES_SQL,
    "check_sales_date_order": CHECK_SALES_DATE_ORDER_SQL,
    "check_sales_measures": CHECK_SALES_MEASURES_SQL,
    "check_birthdates": CHECK_BIRTHDATES_SQL,
    "list_erp_genders": LIST_ERP_GENDERS_SQL,
    "list_countries": LIST_COUNTRIES_SQL,
    "check_category_spaces": CHECK_CATEGORY_SPACES_SQL,
    "list_maintenance": LIST_MAINTENANCE_SQL,
    "check_sales_date_chain": CHECK_SALES_DATE_CHAIN_SQL,
    "check_open_versions": CHECK_OPEN_VERSIONS_SQL,
    "check_surrogate_keys": CHECK_SURROGATE_KEYS_SQL,
    "quality_suite": QUALITY_SUITE_SQL,
    "sales_by_country_category": SALES_BY_COUNTRY_CATEGORY_SQL,
    "sales_by_month": SALES_BY_MONTH_SQL,
    "revenue_rollup_category": REVENUE_ROLLUP_CATEGORY_SQL,
    "sales_pivot_country_year": SALES_PIVOT_COUNTRY_YEAR_SQL,
    "top_products_by_category": TOP_PRODUCTS_BY_CATEGORY_SQL,
    "top_customers_by_country": TOP_CUSTOMERS_BY_COUNTRY_SQL,
    "order_totals": ORDER_TOTALS_SQL,
    "average_order_value_by_country": AVERAGE_ORDER_VALUE_BY_COUNTRY_SQL,
    "product_line_mix_by_year": PRODUCT_LINE_MIX_BY_YEAR_SQL,
    "maintenance_revenue_share": MAINTENANCE_REVENUE_SHARE_SQL,
    "running_revenue_by_country": RUNNING_REVENUE_BY_COUNTRY_SQL,
    "category_growth_month_over_month": CATEGORY_GROWTH_MONTH_OVER_MONTH_SQL,
    "shipping_lead_times": SHIPPING_LEAD_TIMES_SQL,
    "late_shipments": LATE_SHIPMENTS_SQL,
    "new_customers_by_month": NEW_CUSTOMERS_BY_MONTH_SQL,
    "cohort_revenue": COHORT_REVENUE_SQL,
    "repeat_purchase_rate": REPEAT_PURCHASE_RATE_SQL,
    "customers_by_demographics": CUSTOMERS_BY_DEMOGRAPHICS_SQL,
    "products_without_sales": PRODUCTS_WITHOUT_SALES_SQL,
    "customers_without_sales": CUSTOMERS_WITHOUT_SALES_SQL,
    "orphan_sales_report": ORPHAN_SALES_REPORT_SQL,
    "referential_integrity_report": REFERENTIAL_INTEGRITY_REPORT_SQL,
    "duplicate_erp_customers": DUPLICATE_ERP_CUSTOMERS_SQL,
    "fact_fanout_check": FACT_FANOUT_CHECK_SQL,
    "sales_by_customer_profile": SALES_BY_CUSTOMER_PROFILE_SQL,
    "first_order_lag": FIRST_ORDER_LAG_SQL,
    "gross_margin_by_category": GROSS_MARGIN_BY_CATEGORY_SQL,
    "price_change_history": PRICE_CHANGE_HISTORY_SQL,
    "product_category_coverage": PRODUCT_CATEGORY_COVERAGE_SQL,
    "duplicate_crm_customers": DUPLICATE_CRM_CUSTOMERS_SQL,
    "raw_date_defects": RAW_DATE_DEFECTS_SQL,
    "repaired_sales_summary": REPAIRED_SALES_SUMMARY_SQL,
    "column_profile": COLUMN_PROFILE_SQL,
    "rfm_segments": RFM_SEGMENTS_SQL,
    "product_pairs_in_orders": PRODUCT_PAIRS_IN_ORDERS_SQL,
}

# -- delivery parsing ---------------------------------------------------------------

# Declared raw columns per delivery folder, in file order (name, DuckDB type).
DELIVERY_COLUMNS = {
    "cust_info": ("crm_cust_info", [("BIGINT", False), ("VARCHAR", True), ("VARCHAR", True),
                                    ("VARCHAR", True), ("VARCHAR", True), ("VARCHAR", True),
                                    ("DATE", False)]),
    "prd_info": ("crm_prd_info", [("BIGINT", False), ("VARCHAR", True), ("VARCHAR", True),
                                  ("BIGINT", False), ("VARCHAR", True), ("TIMESTAMP", False),
                                  ("TIMESTAMP", False)]),
    "sales_details": ("crm_sales_details", [("VARCHAR", True), ("VARCHAR", True), ("BIGINT", False),
                                            ("INTEGER", False), ("INTEGER", False), ("INTEGER", False),
                                            ("INTEGER", False), ("INTEGER", False), ("INTEGER", False)]),
    "CUST_AZ12": ("erp_cust_az12", [("VARCHAR", True), ("DATE", False), ("VARCHAR", True)]),
    "LOC_A101": ("erp_loc_a101", [("VARCHAR", True), ("VARCHAR", True)]),
    "PX_CAT_G1V2": ("erp_px_cat_g1v2", [("VARCHAR", True), ("VARCHAR", True), ("VARCHAR", True),
                                        ("VARCHAR", True)]),
}


def _field_ok(i: int, typ: str) -> str:
    f = f"f[{i + 1}]"
    if typ == "VARCHAR":
        return "TRUE"
    if typ == "DATE":
        check = f"regexp_full_match({f}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') AND try_cast({f} AS DATE) IS NOT NULL"
    elif typ == "TIMESTAMP":
        check = (f"regexp_full_match({f}, '\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{2}}:\\d{{2}}:\\d{{2}})?') "
                 f"AND try_cast({f} AS TIMESTAMP) IS NOT NULL")
    else:
        check = f"try_cast({f} AS {typ}) IS NOT NULL"
    return f"({f} = '' OR ({check}))"


def _rejects(folder: str) -> str:
    table, cols = DELIVERY_COLUMNS[folder]
    conv = " AND ".join(_field_ok(i, t) for i, (t, _) in enumerate(cols))
    long = " OR ".join(f"length(f[{i + 1}]) > 50" for i, (_, text) in enumerate(cols) if text)
    return f"""
SELECT '{table}' AS table_name, file, line_no, line,
       CASE WHEN len(f) <> {len(cols)} THEN 'field_count'
            WHEN NOT ({conv}) THEN 'conversion'
            WHEN {long} THEN 'too_long' END AS reason
FROM (SELECT file, line_no, line,
             string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1)
                               ELSE line END, ',') AS f
      FROM extract_lines
      WHERE line_no > 1 AND regexp_extract(file, '(?:^|/)(cust_info|prd_info|sales_details|CUST_AZ12|LOC_A101|PX_CAT_G1V2)/', 1) = '{folder}') t"""


DELIVERY_REJECTS_SQL = "\nUNION ALL\n".join(_rejects(f) for f in DELIVERY_COLUMNS)

BRONZE_QUARANTINE_REPORT_SQL = f"""
SELECT file, line_no, line, reason FROM ({DELIVERY_REJECTS_SQL}) r WHERE reason IS NOT NULL
"""

LOAD_BRONZE_SQL = f"""
WITH r AS ({DELIVERY_REJECTS_SQL}),
per_file AS (SELECT table_name, file, count(*) FILTER (WHERE reason IS NULL) AS ok,
                    count(*) FILTER (WHERE reason IS NOT NULL) AS bad FROM r GROUP BY 1, 2),
t AS (SELECT table_name, sum(ok) AS ok, sum(bad) AS bad, max(bad) > 10 AS failed
      FROM per_file GROUP BY 1),
names AS (SELECT unnest([{", ".join(repr(t) for t, _ in DELIVERY_COLUMNS.values())}]) AS table_name)
SELECT n.table_name,
       CAST(CASE WHEN coalesce(t.failed, FALSE) THEN 0 ELSE coalesce(t.ok, 0) END AS BIGINT) AS rows_loaded,
       CAST(coalesce(t.bad, 0) AS BIGINT) AS rows_rejected,
       CASE WHEN coalesce(t.failed, FALSE) THEN 'failed' ELSE 'ok' END AS status
FROM names n LEFT JOIN t USING (table_name)
"""

ORACLE_SQL["bronze_quarantine_report"] = BRONZE_QUARANTINE_REPORT_SQL
ORACLE_SQL["load_bronze"] = LOAD_BRONZE_SQL

REVENUE_RECONCILIATION_SQL = _with_star(f"""
, r AS (SELECT CAST(year({_int_date('sls_order_dt')}) AS INTEGER) AS y, sls_sales, {_REPAIRED_AMOUNT} AS a,
               row_number() OVER (PARTITION BY sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt,
                                  sls_due_dt, sls_sales, sls_quantity, sls_price) > 1 AS again
        FROM crm_sales_details),
raw AS (SELECT y, coalesce(sum(sls_sales), 0) AS received, coalesce(sum(a), 0) AS cleaned,
               count(*) FILTER (WHERE again) AS n, coalesce(sum(a) FILTER (WHERE again), 0) AS repeated
        FROM r GROUP BY y),
fact AS (SELECT CAST(year(order_date) AS INTEGER) AS y, coalesce(sum(sales_amount), 0) AS amount FROM star GROUP BY 1)
SELECT raw.y AS order_year, received AS raw_amount, cleaned - received AS repair_effect,
       amount - cleaned AS fanout_effect, amount AS fact_amount, n AS repeated_lines, repeated AS repeated_amount
FROM raw JOIN fact ON raw.y IS NOT DISTINCT FROM fact.y
""".lstrip())

CUSTOMER_HISTORY_SQL = """
WITH states AS (
  SELECT DISTINCT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
         CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married'
              ELSE 'Unknown' END AS cst_marital_status,
         CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'Unknown' END AS cst_gndr,
         CAST(cst_create_date AS DATE) AS d
  FROM crm_cust_info WHERE cst_id IS NOT NULL)
SELECT cst_id, dense_rank() OVER (PARTITION BY cst_id ORDER BY d NULLS FIRST) AS version_no, cst_key, cst_firstname,
       cst_lastname, cst_marital_status, cst_gndr, d AS valid_from,
       CAST((SELECT min(o.d) FROM states o WHERE o.cst_id = s.cst_id AND (s.d IS NULL OR o.d > s.d)) AS DATE) - 1 AS valid_to,
       NOT EXISTS (SELECT 1 FROM states o WHERE o.cst_id = s.cst_id AND (o.d > s.d OR (s.d IS NULL AND o.d IS NOT NULL)))
         AS is_current
FROM states s
"""

SALES_BY_STORE_ACCOUNT_SQL = _with_silver("""
, m AS (SELECT year(sls_order_dt) AS year, month(sls_order_dt) AS month,
               CASE WHEN sls_cust_id BETWEEN 11000 AND 11004 THEN CAST(sls_cust_id AS VARCHAR) ELSE 'other' END AS account,
               count(*) AS lines, count(DISTINCT sls_ord_num) AS orders, coalesce(sum(sls_sales), 0) AS revenue
        FROM ss GROUP BY 1, 2, 3)
SELECT *, CAST(revenue AS DOUBLE) / nullif(sum(revenue) OVER (PARTITION BY year, month), 0) AS revenue_share FROM m
""".lstrip())

ORACLE_SQL |= {
    "revenue_reconciliation": REVENUE_RECONCILIATION_SQL,
    "customer_history": CUSTOMER_HISTORY_SQL,
    "sales_by_store_account": SALES_BY_STORE_ACCOUNT_SQL,
}


def _archive_sql() -> str:
    """Counts rows that no text or fraction of a second keeps out of a delimited file."""
    texts = {
        "crm_cust_info": ("source_crm/cust_info.csv", "cst_key cst_firstname cst_lastname cst_marital_status cst_gndr"),
        "crm_prd_info": ("source_crm/prd_info.csv", "prd_key prd_nm prd_line"),
        "crm_sales_details": ("source_crm/sales_details.csv", "sls_ord_num sls_prd_key"),
        "erp_cust_az12": ("source_erp/CUST_AZ12.csv", "cid gen"),
        "erp_loc_a101": ("source_erp/LOC_A101.csv", "cid cntry"),
        "erp_px_cat_g1v2": ("source_erp/PX_CAT_G1V2.csv", "id cat subcat maintenance"),
    }
    parts = []
    for table, (path, columns) in texts.items():
        odd = [f"coalesce(contains({c}, ',') OR contains({c}, chr(10)) OR length({c}) > 50, false)" for c in columns.split()]
        if table == "crm_prd_info":
            odd += [f"coalesce(date_trunc('second', {c}) <> {c}, false)" for c in ("prd_start_dt", "prd_end_dt")]
        aside = f"count(*) FILTER (WHERE {' OR '.join(odd)})"
        parts.append(f"SELECT '{table}' AS table_name, '{path}' AS source_path, count(*) - {aside} AS rows_archived, "
                     f"{aside} AS rows_set_aside, count(*) - {aside} AS rows_restored FROM {table}")
    return " UNION ALL ".join(parts)


ORACLE_SQL["archive_raw_tables"] = _archive_sql()
