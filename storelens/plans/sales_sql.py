"""Reference SQL (DuckDB dialect) stating what the jobs of `plans.sales_jobs` return.

Like `plans.reference_sql`, these are second, independent statements of the rules over the raw tables,
with joins and windows where the jobs group and stack.
"""

from __future__ import annotations

from storelens.plans.reference_sql import _DATE, _FOOTFALL_HASH, _INT, _M2, _R4, SILVER_BILLS_CTE, _p

CLEAN_FOOTFALL_CTE = f"""
clean_footfall AS (
    SELECT store_id, {_p(_DATE, 'trade_date')} AS trade_date, {_p(_INT, 'hour')} AS hour,
           CASE WHEN counter_status IS DISTINCT FROM 'OFFLINE' THEN {_p(_INT, 'footfall')} END AS footfall,
           received_at AT TIME ZONE 'UTC' AS received_at, {_FOOTFALL_HASH} AS _row_hash
    FROM footfall
)"""

RECONCILED_STORE_HOUR_SQL = f"""
WITH {CLEAN_FOOTFALL_CTE},
{SILVER_BILLS_CTE},
readings AS (
    SELECT * FROM clean_footfall WHERE trade_date IS NOT NULL AND hour IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store_id, trade_date, hour ORDER BY received_at DESC, _row_hash) = 1
),
sales AS (
    SELECT store_id, CAST(bill_ts AS DATE) AS trade_date, CAST(hour(bill_ts) AS INTEGER) AS hour,
           COUNT(bill_id) AS bills, {_M2.format(x='bill_amount')} AS revenue
    FROM silver_bills GROUP BY 1, 2, 3
),
names AS (
    SELECT store_id, nfc_normalize(replace(lower(nfc_normalize(trim(city))), 'ß', 'ss')) AS city,
           nfc_normalize(replace(lower(nfc_normalize(trim(format))), 'ß', 'ss')) AS format
    FROM stores
)
SELECT k.store_id, k.trade_date, k.hour, n.city, n.format, isodow(k.trade_date) IN (6, 7) AS is_weekend,
       r.store_id IS NOT NULL AS has_reading, r.footfall,
       CAST(COALESCE(s.bills, 0) AS BIGINT) AS bills, COALESCE(s.revenue, 0.0) AS revenue,
       CASE WHEN r.footfall > 0 THEN CAST(COALESCE(s.bills, 0) AS DOUBLE) / r.footfall END AS conversion_rate,
       COALESCE(r.footfall > 0, false) AS sensor_ok
FROM (SELECT store_id, trade_date, hour FROM readings UNION SELECT store_id, trade_date, hour FROM sales) k
LEFT JOIN readings r ON r.store_id = k.store_id AND r.trade_date = k.trade_date AND r.hour = k.hour
LEFT JOIN sales s ON s.store_id = k.store_id AND s.trade_date IS NOT DISTINCT FROM k.trade_date AND s.hour IS NOT DISTINCT FROM k.hour
LEFT JOIN names n ON n.store_id = k.store_id
"""

_BEFORE_LOAD = RECONCILED_STORE_HOUR_SQL.replace("FROM bills", "FROM bills_before").replace("FROM footfall", "FROM footfall_before")

STORE_HOUR_CHANGES_SQL = f"""
WITH last_load AS (SELECT MAX({_p(_DATE, 'trade_date')}) AS loaded_at FROM footfall),
bills_before AS (SELECT b.* FROM bills b, last_load WHERE b.received_at AT TIME ZONE 'UTC' < loaded_at),
footfall_before AS (SELECT f.* FROM footfall f, last_load WHERE f.received_at AT TIME ZONE 'UTC' < loaded_at),
loaded AS ({_BEFORE_LOAD}),
recent AS ({RECONCILED_STORE_HOUR_SQL}),
new_rows AS (SELECT * FROM recent EXCEPT SELECT * FROM loaded),
old_rows AS (SELECT * FROM loaded EXCEPT SELECT * FROM recent)
SELECT CASE WHEN EXISTS (SELECT 1 FROM old_rows o WHERE o.store_id = n.store_id AND o.trade_date IS NOT DISTINCT FROM n.trade_date
                         AND o.hour IS NOT DISTINCT FROM n.hour) THEN 'update' ELSE 'insert' END AS change, n.*
FROM new_rows n
UNION ALL
SELECT 'delete', o.* FROM old_rows o
WHERE NOT EXISTS (SELECT 1 FROM new_rows n WHERE o.store_id = n.store_id AND o.trade_date IS NOT DISTINCT FROM n.trade_date
                  AND o.hour IS NOT DISTINCT FROM n.hour)
"""

TRAFFIC_BILLS_RELATION_SQL = f"""
WITH reconciled AS ({RECONCILED_STORE_HOUR_SQL})
SELECT store_id, COUNT(*) AS usable_hours, {_R4.format(x='SUM(bills) / SUM(footfall)')} AS conversion_rate,
       CASE WHEN MIN(footfall) < MAX(footfall) THEN {_R4.format(x='regr_slope(bills, footfall)')} END AS bills_per_extra_visitor,
       CASE WHEN MIN(footfall) < MAX(footfall) AND MIN(bills) < MAX(bills) THEN {_R4.format(x='corr(bills, footfall)')} END AS correlation
FROM reconciled WHERE sensor_ok GROUP BY store_id
"""

_CENTS = "CAST(ROUND(CAST({x} AS DECIMAL(38,12)), 2) AS DOUBLE)"

REVENUE_CHANGE_DRIVERS_SQL = f"""
WITH reconciled AS ({RECONCILED_STORE_HOUR_SQL}),
weeks AS (
    SELECT store_id, CAST(date_trunc('week', trade_date) AS DATE) AS week_start,
           CAST(SUM(footfall) AS DOUBLE) AS f, CAST(SUM(bills) AS DOUBLE) AS b, {_M2.format(x='revenue')} AS r
    FROM reconciled WHERE sensor_ok GROUP BY 1, 2
),
pairs AS (
    SELECT w.*, p.f AS f0, p.b AS b0, p.r AS r0, LEAST(w.b, w.r, p.b, p.r) > 0 AS split,
           CASE WHEN LEAST(w.r, p.r) <= 0 THEN NULL WHEN w.r = p.r THEN w.r ELSE (w.r - p.r) / (ln(w.r) - ln(p.r)) END AS m
    FROM weeks w JOIN weeks p ON p.store_id = w.store_id AND p.week_start = w.week_start - INTERVAL 7 DAY
)
SELECT store_id, week_start, r AS revenue, r0 AS prev_revenue, {_CENTS.format(x='r - r0')} AS revenue_change,
       CASE WHEN split THEN {_CENTS.format(x='m * ln(f / f0)')} END AS visitors_effect,
       CASE WHEN split THEN {_CENTS.format(x='m * ln((b / f) / (b0 / f0))')} END AS conversion_effect,
       CASE WHEN split THEN {_CENTS.format(x='m * ln((r / b) / (r0 / b0))')} END AS basket_effect
FROM pairs
"""

BILL_LAST_KNOWN_TRAFFIC_SQL = f"""
WITH {CLEAN_FOOTFALL_CTE},
{SILVER_BILLS_CTE},
known AS (
    SELECT store_id, CAST(trade_date AS TIMESTAMP) + to_hours(hour) AS reading_hour, footfall, received_at, _row_hash
    FROM clean_footfall WHERE trade_date IS NOT NULL AND hour BETWEEN 0 AND 23 AND footfall > 0
),
newest AS (
    SELECT b.bill_id, k.reading_hour, k.footfall
    FROM silver_bills b JOIN known k ON k.store_id = b.store_id AND k.received_at <= b.bill_ts
    QUALIFY row_number() OVER (PARTITION BY b.bill_id ORDER BY reading_hour DESC, k.received_at DESC, k._row_hash) = 1
)
SELECT b.bill_id, b.store_id, b.bill_ts, n.reading_hour, n.footfall
FROM silver_bills b LEFT JOIN newest n ON n.bill_id IS NOT DISTINCT FROM b.bill_id
"""

COUNTER_OUTAGE_SALES_SQL = f"""
WITH {CLEAN_FOOTFALL_CTE},
{SILVER_BILLS_CTE},
days AS (SELECT CAST(unnest(generate_series(MIN(trade_date), MAX(trade_date), INTERVAL 1 DAY)) AS DATE) AS trade_date FROM clean_footfall),
hours AS (
    SELECT s.store_id, d.trade_date, h.hour, CAST(d.trade_date AS TIMESTAMP) + to_hours(h.hour) AS hour_start,
           row_number() OVER (PARTITION BY s.store_id ORDER BY d.trade_date, h.hour) AS n
    FROM (SELECT store_id FROM clean_footfall UNION SELECT store_id FROM silver_bills) s, days d,
         (SELECT CAST(unnest(range(10, 22)) AS INTEGER) AS hour) h
),
dark AS (
    SELECT h.*, n - row_number() OVER (PARTITION BY store_id ORDER BY n) AS run FROM hours h
    WHERE NOT EXISTS (SELECT 1 FROM clean_footfall f WHERE f.store_id = h.store_id AND f.trade_date = h.trade_date AND f.hour = h.hour AND f.footfall > 0)
),
outages AS (
    SELECT store_id, MIN(hour_start) AS outage_start, MAX(hour_start) + INTERVAL 1 HOUR AS outage_end, COUNT(*) AS dark_hours
    FROM dark GROUP BY store_id, run
)
SELECT o.store_id, outage_start, outage_end, dark_hours, COUNT(b.bill_id) AS bills, COALESCE({_M2.format(x='b.bill_amount')}, 0.0) AS revenue
FROM outages o LEFT JOIN silver_bills b ON b.store_id = o.store_id AND b.bill_ts >= outage_start AND b.bill_ts < outage_end
GROUP BY ALL
"""

SALES_BURSTS_SQL = f"""
WITH {SILVER_BILLS_CTE},
steps AS (
    SELECT *, CASE WHEN bill_ts - lag(bill_ts) OVER (PARTITION BY store_id ORDER BY bill_ts) <= INTERVAL 10 MINUTE THEN 0 ELSE 1 END AS starts
    FROM silver_bills WHERE bill_ts IS NOT NULL
),
numbered AS (SELECT *, SUM(starts) OVER (PARTITION BY store_id ORDER BY bill_ts) AS burst FROM steps)
SELECT store_id, MIN(bill_ts) AS burst_start, MAX(bill_ts) AS burst_end, COUNT(*) AS bills, COALESCE({_M2.format(x='bill_amount')}, 0.0) AS revenue
FROM numbered GROUP BY store_id, burst
"""

STORE_HOUR_HISTORY_SQL = f"""
WITH {CLEAN_FOOTFALL_CTE},
{SILVER_BILLS_CTE},
landings AS (SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day FROM bills UNION SELECT CAST(received_at AS DATE) FROM clean_footfall),
days AS (SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM landings),
readings AS (
    SELECT day, f.* FROM clean_footfall f JOIN days ON CAST(f.received_at AS DATE) <= day WHERE trade_date IS NOT NULL AND hour IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY day, store_id, trade_date, hour ORDER BY received_at DESC, _row_hash) = 1
),
copies AS (
    SELECT day, b.* FROM b_typed b JOIN days ON CAST(b.received_at AT TIME ZONE 'UTC' AS DATE) <= day
    QUALIFY row_number() OVER (PARTITION BY day, bill_id ORDER BY b.received_at DESC, _row_hash) = 1
),
sales AS (
    SELECT day, store_id, CAST(bill_ts AS DATE) AS trade_date, CAST(hour(bill_ts) AS INTEGER) AS hour,
           COUNT(bill_id) AS bills, {_M2.format(x='bill_amount')} AS revenue
    FROM copies JOIN stores USING (store_id) WHERE city IS NOT NULL AND COALESCE(hour(bill_ts) BETWEEN 10 AND 21, true) GROUP BY 1, 2, 3, 4
),
stacked AS (
    SELECT day, store_id, trade_date, hour, true AS has_reading, footfall, 0 AS bills, 0.0 AS revenue FROM readings
    UNION ALL SELECT day, store_id, trade_date, hour, false, NULL, bills, revenue FROM sales
),
states AS (
    SELECT day, store_id, trade_date, hour, bool_or(has_reading) AS has_reading, MAX(footfall) AS footfall,
           CAST(SUM(bills) AS BIGINT) AS bills, COALESCE(SUM(revenue), 0.0) AS revenue
    FROM stacked GROUP BY 1, 2, 3, 4
),
numbered AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY store_id, trade_date, hour, has_reading, footfall, bills, revenue ORDER BY day) AS INTEGER) AS run FROM states
),
runs AS (
    SELECT store_id, trade_date, hour, MIN(day) AS valid_from, NULLIF(MAX(day), (SELECT MAX(day) FROM days)) AS valid_to, has_reading, footfall, bills, revenue
    FROM numbered GROUP BY store_id, trade_date, hour, has_reading, footfall, bills, revenue, run
),
names AS (
    SELECT store_id, nfc_normalize(replace(lower(nfc_normalize(trim(city))), 'ß', 'ss')) AS city,
           nfc_normalize(replace(lower(nfc_normalize(trim(format))), 'ß', 'ss')) AS format
    FROM stores
)
SELECT r.store_id, trade_date, hour, valid_from, valid_to, city, format, isodow(trade_date) IN (6, 7) AS is_weekend, has_reading, footfall, bills, revenue,
       CASE WHEN footfall > 0 THEN CAST(bills AS DOUBLE) / footfall END AS conversion_rate, COALESCE(footfall > 0, false) AS sensor_ok
FROM runs r LEFT JOIN names n ON n.store_id = r.store_id
"""

RECOVER_REJECTED_BILLS_SQL = f"""
WITH {SILVER_BILLS_CTE},
forms AS (SELECT store_id, city, nfc_normalize(lower(trim(store_id))) AS form FROM stores),
lone AS (SELECT form, MIN(store_id) AS store_id, MIN(city) AS city FROM forms GROUP BY form HAVING COUNT(DISTINCT store_id) = 1),
placed AS (
    SELECT r.*, COALESCE(s.store_id, l.store_id) AS found, CASE WHEN s.store_id IS NULL THEN l.city ELSE s.city END AS found_city
    FROM bill_rejects r LEFT JOIN stores s ON s.store_id = r.store_id LEFT JOIN lone l ON l.form = nfc_normalize(lower(trim(r.store_id)))
)
SELECT bill_id, store_id AS store_id_sent, found AS store_id, bill_ts, items, bill_amount, received_at AT TIME ZONE 'UTC' AS received_at,
       CASE WHEN found IS NULL THEN 'unknown_store' WHEN bill_hour < 10 OR bill_hour > 21 THEN 'outside_trading_hours'
            WHEN found_city IS NULL THEN 'needs_city' ELSE 'recovered' END AS outcome
FROM placed
"""

# Exact counts; the job's estimates lie within 5 % of them.
DISTINCT_BILLS_ANY_PERIOD_SQL = """
WITH landed AS (SELECT store_id, bill_id, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day FROM bills WHERE bill_id IS NOT NULL),
periods AS (
    SELECT *, 'week' AS period, CAST(date_trunc('week', day) AS DATE) AS period_start FROM landed
    UNION ALL SELECT *, 'month', CAST(date_trunc('month', day) AS DATE) FROM landed
    UNION ALL SELECT *, 'all', (SELECT MIN(day) FROM landed) FROM landed
)
SELECT store_id, period, period_start, COUNT(*) AS rows, CAST(COUNT(DISTINCT bill_id) AS DOUBLE) AS distinct_bills_estimate
FROM periods GROUP BY 1, 2, 3
"""

SALES_SQL = {
}
