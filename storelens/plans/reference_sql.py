"""Reference SQL (DuckDB dialect) stating what each job returns.

The tests run these statements over the raw ``stores``, ``footfall`` and
``bills`` tables and compare the result with the Spark job: the SQL is a
second, independent statement of the rules (row-at-a-time, window-based
deduplication, plain joins), not the plan Spark runs.  Each statement is
self-contained; shared steps are spelled out once as CTE fragments below.

Engine differences handled here: DuckDB casts ``'12.5'`` to an integer and
accepts ``'2025/04/01'`` as a date, so every parse is guarded by the same
pattern the Spark parsers use; DuckDB's ``isodow`` replaces Spark's
``dayofweek``; ratios and money are rounded through decimals on both sides.
"""

from __future__ import annotations

# ---------------------------------------------------------------- fragments

# Lenient parsers: the text patterns accepted for each declared type.
_INT = "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS INTEGER) END"
_DOUBLE = (
    "CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST(trim({c}) AS DOUBLE) END"
)
_DATE = (
    "CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN CAST(TRY_STRPTIME(trim({c}), '%Y-%m-%d') AS DATE) END"
)
_TS = (
    "CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
    "THEN TRY_STRPTIME(replace(trim({c}), 'T', ' '), '%Y-%m-%d %H:%M:%S') END"
)


def _p(template: str, column: str) -> str:
    return template.format(c=column)


# Ratio rounded half up to 4 places after settling at 12 places.
_R4 = "CAST(ROUND(CAST(({x}) AS DECIMAL(38,12)), 4) AS DOUBLE)"
# Exact money total rounded half up to 2 places.
_M2 = "CAST(ROUND(SUM(CAST({x} AS DECIMAL(38,10))), 2) AS DOUBLE)"

_BILL_HASH = (
    "sha256(concat_ws('||', coalesce(bill_id, ''), coalesce(store_id, ''), coalesce(bill_ts, ''), "
    "coalesce(items, ''), coalesce(bill_amount, '')))"
)
_FOOTFALL_HASH = (
    "sha256(concat_ws('||', coalesce(store_id, ''), coalesce(trade_date, ''), coalesce(hour, ''), "
    "coalesce(counter_status, ''), coalesce(footfall, '')))"
)

SILVER_FOOTFALL_CTE = f"""
ff_typed AS (
    SELECT store_id,
           {_p(_DATE, 'trade_date')} AS trade_date,
           {_p(_INT, 'hour')} AS hour,
           counter_status,
           footfall AS footfall_raw,
           {_p(_INT, 'footfall')} AS footfall_int,
           received_at
    FROM footfall
),
silver_footfall AS (
    SELECT store_id, trade_date, hour, counter_status,
           CASE WHEN counter_status = 'OFFLINE' THEN NULL ELSE footfall_int END AS footfall,
           received_at, footfall_raw
    FROM ff_typed
)"""

SILVER_BILLS_CTE = f"""
b_typed AS (
    SELECT bill_id, store_id,
           {_p(_TS, 'bill_ts')} AS bill_ts,
           {_p(_INT, 'items')} AS items,
           {_p(_DOUBLE, 'bill_amount')} AS bill_amount,
           received_at,
           {_BILL_HASH} AS _row_hash
    FROM bills
),
b_dedup AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY bill_id ORDER BY received_at DESC NULLS LAST, _row_hash) AS rn
        FROM b_typed
    ) WHERE rn = 1
),
b_class AS (
    SELECT d.*, CAST(hour(d.bill_ts) AS INTEGER) AS bill_hour, s.city, s.format,
           CASE WHEN s.city IS NULL THEN 'unknown_store'
                WHEN hour(d.bill_ts) < 10 OR hour(d.bill_ts) > 21 THEN 'outside_trading_hours'
           END AS reject_reason
    FROM b_dedup d LEFT JOIN stores s ON d.store_id = s.store_id
),
silver_bills AS (SELECT * FROM b_class WHERE reject_reason IS NULL),
bill_rejects AS (SELECT * FROM b_class WHERE reject_reason IS NOT NULL)"""

HOURLY_CTE = f"""
hourly AS (
    SELECT store_id, CAST(bill_ts AS DATE) AS trade_date, CAST(hour(bill_ts) AS INTEGER) AS hour,
           CAST(COUNT(bill_id) AS BIGINT) AS bills,
           {_M2.format(x='bill_amount')} AS revenue
    FROM silver_bills
    GROUP BY 1, 2, 3
)"""

GOLD_CTE = f"""
{SILVER_FOOTFALL_CTE},
{SILVER_BILLS_CTE},
{HOURLY_CTE},
gold AS (
    SELECT f.store_id, s.city, s.format, f.trade_date, f.hour,
           isodow(f.trade_date) IN (6, 7) AS is_weekend,
           f.footfall,
           CAST(COALESCE(h.bills, 0) AS BIGINT) AS bills,
           CAST(COALESCE(h.revenue, 0.0) AS DOUBLE) AS revenue,
           CASE WHEN f.footfall > 0 THEN CAST(COALESCE(h.bills, 0) AS DOUBLE) / f.footfall END AS conversion_rate,
           COALESCE(f.footfall > 0, false) AS sensor_ok
    FROM silver_footfall f
    LEFT JOIN hourly h ON f.store_id = h.store_id AND f.trade_date = h.trade_date AND f.hour = h.hour
    LEFT JOIN stores s ON f.store_id = s.store_id
),
usable AS (SELECT * FROM gold WHERE sensor_ok)"""

_GOLD_COLS = "store_id, city, format, trade_date, hour, is_weekend, footfall, bills, revenue, conversion_rate, sensor_ok"
_TOP_COLS = "store_id, city, format, trade_date, hour, footfall, bills, revenue, conversion_rate"

# ---------------------------------------------------------------- gold and analytics

BUILD_STORE_HOUR_SQL = f"WITH {GOLD_CTE}\nSELECT {_GOLD_COLS} FROM gold"

STORE_CONVERSION_RANKING_SQL = f"""WITH {GOLD_CTE}
SELECT store_id, city, format,
       {_R4.format(x='AVG(conversion_rate)')} AS avg_conversion_rate,
       CAST(COUNT(*) AS BIGINT) AS usable_store_hours,
       CAST(SUM(bills) AS BIGINT) AS total_bills,
       CAST(SUM(footfall) AS BIGINT) AS total_footfall
FROM usable GROUP BY store_id, city, format
ORDER BY avg_conversion_rate DESC NULLS LAST, store_id"""

TOP_CONVERSION_STORES_SQL = f"""SELECT * FROM ({STORE_CONVERSION_RANKING_SQL}) ORDER BY avg_conversion_rate DESC NULLS LAST, store_id LIMIT 5"""

WEEKDAY_WEEKEND_CONVERSION_SQL = f"""WITH {GOLD_CTE}
SELECT CASE WHEN is_weekend THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       CAST(SUM(footfall) AS BIGINT) AS total_footfall,
       CAST(SUM(bills) AS BIGINT) AS total_bills,
       {_R4.format(x='CAST(SUM(bills) AS DOUBLE) / NULLIF(SUM(footfall), 0)')} AS conversion_rate,
       {_M2.format(x='revenue')} AS total_revenue
FROM usable GROUP BY 1 ORDER BY 1"""

TOP_REVENUE_HOURS_SQL = f"""WITH {GOLD_CTE}
SELECT {_TOP_COLS} FROM usable
ORDER BY revenue DESC, store_id NULLS FIRST, trade_date NULLS FIRST, hour NULLS FIRST, footfall NULLS FIRST
LIMIT 20"""

STORE_HOUR_PREVIEW_SQL = f"""WITH {GOLD_CTE}
SELECT {_GOLD_COLS} FROM gold
ORDER BY store_id NULLS FIRST, trade_date NULLS FIRST, hour NULLS FIRST, footfall NULLS FIRST
LIMIT 30"""

STORE_DAILY_SUMMARY_SQL = f"""WITH {GOLD_CTE}
SELECT store_id, trade_date,
       CAST(COUNT(*) AS BIGINT) AS hours,
       CAST(COUNT(*) FILTER (WHERE sensor_ok) AS BIGINT) AS usable_hours,
       CAST(COALESCE(SUM(footfall) FILTER (WHERE sensor_ok), 0) AS BIGINT) AS footfall,
       CAST(SUM(bills) AS BIGINT) AS bills,
       {_M2.format(x='revenue')} AS revenue,
       {_R4.format(x='CAST(SUM(bills) FILTER (WHERE sensor_ok) AS DOUBLE) / NULLIF(COALESCE(SUM(footfall) FILTER (WHERE sensor_ok), 0), 0)')} AS conversion_rate
FROM gold WHERE trade_date IS NOT NULL GROUP BY store_id, trade_date"""

CITY_FORMAT_CONVERSION_SQL = f"""WITH {GOLD_CTE}
SELECT city, format,
       CAST(COUNT(DISTINCT store_id) AS BIGINT) AS stores,
       CAST(SUM(footfall) AS BIGINT) AS total_footfall,
       CAST(SUM(bills) AS BIGINT) AS total_bills,
       {_R4.format(x='CAST(SUM(bills) AS DOUBLE) / NULLIF(SUM(footfall), 0)')} AS conversion_rate,
       {_M2.format(x='revenue')} AS total_revenue
FROM usable GROUP BY city, format"""

HOUR_OF_DAY_PROFILE_SQL = f"""WITH {GOLD_CTE}
SELECT hour,
       CAST(COUNT(*) AS BIGINT) AS store_hours,
       CAST(ROUND(CAST(AVG(footfall) AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_footfall,
       CAST(SUM(bills) AS BIGINT) AS total_bills,
       {_R4.format(x='CAST(SUM(bills) AS DOUBLE) / NULLIF(SUM(footfall), 0)')} AS conversion_rate,
       CAST(ROUND(CAST(SUM(CAST(revenue AS DECIMAL(38,10))) / COUNT(*) AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_revenue
FROM usable GROUP BY hour"""

CONVERSION_ROLLUP_SQL = f"""WITH {GOLD_CTE}
SELECT CASE GROUPING(city, store_id) WHEN 0 THEN 'store' WHEN 1 THEN 'city' ELSE 'total' END AS level,
       city, store_id,
       CAST(SUM(footfall) AS BIGINT) AS total_footfall,
       CAST(SUM(bills) AS BIGINT) AS total_bills,
       {_R4.format(x='CAST(SUM(bills) AS DOUBLE) / NULLIF(SUM(footfall), 0)')} AS conversion_rate
FROM usable GROUP BY ROLLUP (city, store_id)"""

_HEAT_CELLS = ",\n       ".join(
    _R4.format(x=f"CAST(SUM(bills) FILTER (WHERE hour = {h}) AS DOUBLE) / NULLIF(SUM(footfall) FILTER (WHERE hour = {h}), 0)")
    + f" AS h{h}"
    for h in range(10, 22)
)
WEEKDAY_HOUR_HEATMAP_SQL = f"""WITH {GOLD_CTE}
SELECT CAST(isodow(trade_date) AS INTEGER) AS day_of_week,
       ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'][isodow(trade_date)] AS day_name,
       {_HEAT_CELLS}
FROM usable WHERE hour BETWEEN 10 AND 21 AND trade_date IS NOT NULL
GROUP BY 1, 2"""

WEEKLY_STORE_TREND_SQL = f"""WITH {GOLD_CTE},
weekly AS (
    SELECT store_id, CAST(date_trunc('week', trade_date) AS DATE) AS week_start,
           CAST(SUM(bills) AS BIGINT) AS bills, {_M2.format(x='revenue')} AS revenue
    FROM gold WHERE trade_date IS NOT NULL GROUP BY 1, 2
)
SELECT w.store_id, w.week_start, w.bills, w.revenue,
       p.bills AS prev_week_bills, w.bills - p.bills AS bills_change
FROM weekly w LEFT JOIN weekly p
  ON p.store_id IS NOT DISTINCT FROM w.store_id AND p.week_start = w.week_start - INTERVAL 7 DAY"""

STORE_RANK_IN_CITY_SQL = f"""WITH {GOLD_CTE},
per_store AS (
    SELECT city, store_id,
           {_R4.format(x='CAST(SUM(bills) AS DOUBLE) / NULLIF(SUM(footfall), 0)')} AS conversion_rate
    FROM usable GROUP BY store_id, city
)
SELECT a.city, a.store_id, a.conversion_rate,
       CAST(1 + (SELECT COUNT(*) FROM per_store b
                 WHERE b.city IS NOT DISTINCT FROM a.city
                   AND (b.conversion_rate > a.conversion_rate
                        OR (a.conversion_rate IS NULL AND b.conversion_rate IS NOT NULL))) AS INTEGER) AS city_rank,
       CAST((SELECT COUNT(*) FROM per_store b WHERE b.city IS NOT DISTINCT FROM a.city) AS BIGINT) AS stores_in_city
FROM per_store a"""

CUMULATIVE_STORE_REVENUE_SQL = f"""WITH {GOLD_CTE},
daily AS (
    SELECT store_id, trade_date, ROUND(SUM(CAST(revenue AS DECIMAL(38,10))), 2) AS rev
    FROM gold WHERE trade_date IS NOT NULL GROUP BY 1, 2
)
SELECT store_id, trade_date, CAST(rev AS DOUBLE) AS daily_revenue,
       CAST(ROUND(SUM(rev) OVER (PARTITION BY store_id ORDER BY trade_date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DOUBLE) AS cumulative_revenue
FROM daily"""

ROLLING_7DAY_CONVERSION_SQL = f"""WITH {GOLD_CTE},
days AS (SELECT DISTINCT store_id, trade_date FROM gold WHERE trade_date IS NOT NULL),
agg AS (
    SELECT d.store_id, d.trade_date,
           CAST(COALESCE(SUM(u.footfall), 0) AS BIGINT) AS footfall_7d,
           CAST(COALESCE(SUM(u.bills), 0) AS BIGINT) AS bills_7d
    FROM days d LEFT JOIN usable u
      ON u.store_id IS NOT DISTINCT FROM d.store_id
     AND u.trade_date BETWEEN d.trade_date - INTERVAL 6 DAY AND d.trade_date
    GROUP BY 1, 2
)
SELECT store_id, trade_date, footfall_7d, bills_7d,
       {_R4.format(x='CAST(bills_7d AS DOUBLE) / NULLIF(footfall_7d, 0)')} AS conversion_7d
FROM agg"""

REVENUE_PER_VISITOR_SQL = f"""WITH {GOLD_CTE}
SELECT store_id,
       CAST(SUM(footfall) AS BIGINT) AS total_footfall,
       {_M2.format(x='revenue')} AS total_revenue,
       {_R4.format(x='CAST(SUM(CAST(revenue AS DECIMAL(38,10))) AS DOUBLE) / NULLIF(SUM(footfall), 0)')} AS revenue_per_visitor
FROM usable GROUP BY store_id"""

PEAK_HOUR_PER_STORE_SQL = f"""WITH {GOLD_CTE},
per_hour AS (SELECT store_id, hour, AVG(footfall) AS avg_f FROM usable GROUP BY 1, 2),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY avg_f DESC, hour) AS rn FROM per_hour
)
SELECT store_id, CAST(hour AS INTEGER) AS peak_hour,
       CAST(ROUND(CAST(avg_f AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_footfall
FROM ranked WHERE rn = 1"""

LOW_CONVERSION_HOURS_SQL = f"""WITH {GOLD_CTE}
SELECT {_TOP_COLS} FROM usable WHERE footfall >= 50 AND conversion_rate < 0.05"""

# ---------------------------------------------------------------- checks

GOLD_ROW_COUNTS_SQL = f"""WITH {GOLD_CTE}
SELECT CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE sensor_ok) AS BIGINT) AS usable_rows,
       CAST(COUNT(*) FILTER (WHERE NOT sensor_ok) AS BIGINT) AS unusable_rows
FROM gold"""

RECONCILE_BILL_COUNTS_SQL = f"""WITH {GOLD_CTE},
s AS (SELECT CAST(COUNT(*) AS BIGINT) AS silver_bills FROM silver_bills),
g AS (SELECT CAST(COALESCE(SUM(bills), 0) AS BIGINT) AS gold_bills FROM gold)
SELECT silver_bills, gold_bills, gold_bills - silver_bills AS difference, gold_bills = silver_bills AS passed
FROM s, g"""

RECONCILE_REVENUE_SQL = f"""WITH {GOLD_CTE},
s AS (SELECT ROUND(COALESCE(SUM(CAST(bill_amount AS DECIMAL(38,10))), 0), 2) AS v FROM silver_bills),
g AS (SELECT ROUND(COALESCE(SUM(CAST(revenue AS DECIMAL(38,10))), 0), 2) AS v FROM gold)
SELECT CAST(s.v AS DOUBLE) AS silver_revenue, CAST(g.v AS DOUBLE) AS gold_revenue,
       CAST(g.v - s.v AS DOUBLE) AS difference, abs(g.v - s.v) <= 1.0 AS passed
FROM s, g"""

_GOLD_NAMES = ["store_id", "city", "format", "trade_date", "hour", "is_weekend", "footfall", "bills", "revenue",
               "conversion_rate", "sensor_ok"]
STORE_HOUR_COLUMNS_CHECK_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"({i + 1}, '{n}', '{n}', true)" for i, n in enumerate(_GOLD_NAMES)
) + ") AS t(position, expected, actual, passed)"

DUPLICATE_STORE_HOUR_KEYS_SQL = f"""WITH {GOLD_CTE}
SELECT store_id, trade_date, hour, CAST(COUNT(*) AS BIGINT) AS rows
FROM gold GROUP BY 1, 2, 3 HAVING COUNT(*) > 1"""

STORE_HOUR_CHECKS_SQL = f"""WITH {GOLD_CTE},
e AS (SELECT COUNT(*) AS rows, COUNT(*) FILTER (WHERE footfall > 0) AS usable FROM silver_footfall),
a AS (SELECT COUNT(*) AS rows, COUNT(*) FILTER (WHERE sensor_ok) AS usable,
             COALESCE(SUM(bills), 0) AS bills,
             ROUND(COALESCE(SUM(CAST(revenue AS DECIMAL(38,10))), 0), 2) AS revenue FROM gold),
b AS (SELECT COUNT(*) AS bills, ROUND(COALESCE(SUM(CAST(bill_amount AS DECIMAL(38,10))), 0), 2) AS revenue
      FROM silver_bills),
d AS (SELECT COUNT(*) AS n FROM (SELECT 1 FROM gold GROUP BY store_id, trade_date, hour HAVING COUNT(*) > 1))
SELECT "check", expected, actual, passed FROM (
    SELECT 1 AS o, 'rows' AS "check", CAST(e.rows AS VARCHAR) AS expected, CAST(a.rows AS VARCHAR) AS actual,
           e.rows = a.rows AS passed FROM e, a
    UNION ALL SELECT 2, 'usable_rows', CAST(e.usable AS VARCHAR), CAST(a.usable AS VARCHAR), e.usable = a.usable FROM e, a
    UNION ALL SELECT 3, 'duplicate_keys', '0', CAST(d.n AS VARCHAR), d.n = 0 FROM d
    UNION ALL SELECT 4, 'bills', CAST(b.bills AS VARCHAR), CAST(a.bills AS VARCHAR), b.bills = a.bills FROM a, b
    UNION ALL SELECT 5, 'revenue', CAST(CAST(b.revenue AS DECIMAL(38,2)) AS VARCHAR),
           CAST(CAST(a.revenue AS DECIMAL(38,2)) AS VARCHAR), abs(a.revenue - b.revenue) <= 1.0 FROM a, b
    UNION ALL SELECT 6, 'columns', '{",".join(_GOLD_NAMES)}', '{",".join(_GOLD_NAMES)}', true
) ORDER BY o"""

FOOTFALL_STATUS_COUNTS_SQL = f"""WITH {SILVER_FOOTFALL_CTE}
SELECT CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE footfall_raw = 'ERR') AS BIGINT) AS err_rows,
       CAST(COUNT(*) FILTER (WHERE counter_status = 'OFFLINE') AS BIGINT) AS offline_rows,
       CAST(COUNT(*) FILTER (WHERE footfall > 0) AS BIGINT) AS usable_rows,
       CAST(COUNT(*) FILTER (WHERE footfall IS NULL OR footfall <= 0) AS BIGINT) AS unusable_rows
FROM silver_footfall"""

REJECT_REASON_COUNTS_SQL = f"""WITH {SILVER_BILLS_CTE}
SELECT reject_reason, CAST(COUNT(*) AS BIGINT) AS rejected FROM bill_rejects GROUP BY 1 ORDER BY 1"""

CLEANING_AUDIT_SQL = f"""WITH {SILVER_FOOTFALL_CTE}, {SILVER_BILLS_CTE}
SELECT 'footfall' AS dataset, 'rows_in' AS metric, CAST(COUNT(*) AS BIGINT) AS value FROM footfall
UNION ALL SELECT 'footfall', 'err_rows', COUNT(*) FILTER (WHERE footfall = 'ERR') FROM footfall
UNION ALL SELECT 'footfall', 'offline_rows', COUNT(*) FILTER (WHERE counter_status = 'OFFLINE') FROM footfall
UNION ALL SELECT 'footfall', 'rows_out', COUNT(*) FROM silver_footfall
UNION ALL SELECT 'bills', 'rows_in', COUNT(*) FROM bills
UNION ALL SELECT 'bills', 'after_dedup', COUNT(*) FROM b_dedup
UNION ALL SELECT 'bills', 'duplicates_removed', (SELECT COUNT(*) FROM bills) - (SELECT COUNT(*) FROM b_dedup)
UNION ALL SELECT 'bills', 'unknown_store', COUNT(*) FILTER (WHERE reject_reason = 'unknown_store') FROM bill_rejects
UNION ALL SELECT 'bills', 'outside_trading_hours', COUNT(*) FILTER (WHERE reject_reason = 'outside_trading_hours') FROM bill_rejects
UNION ALL SELECT 'bills', 'rows_out', COUNT(*) FROM silver_bills"""

# ---------------------------------------------------------------- silver and bills

HOURLY_BILL_TOTALS_SQL = f"""WITH {SILVER_BILLS_CTE}, {HOURLY_CTE}
SELECT store_id, trade_date, hour, bills, revenue FROM hourly"""

BASKET_METRICS_SQL = f"""WITH {SILVER_BILLS_CTE}
SELECT store_id,
       CAST(COUNT(bill_id) AS BIGINT) AS bills,
       CAST(ROUND(CAST(AVG(items) AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_items,
       CAST(ROUND(CAST(AVG(bill_amount) AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_amount,
       CAST(COUNT(*) FILTER (WHERE bill_amount < 0) AS BIGINT) AS refunds,
       {_M2.format(x='bill_amount')} AS revenue
FROM silver_bills GROUP BY store_id"""

MEDIAN_BILL_AMOUNT_BY_STORE_SQL = f"""WITH {SILVER_BILLS_CTE}
SELECT store_id, CAST(COUNT(bill_amount) AS BIGINT) AS amounts, CAST(median(bill_amount) AS DOUBLE) AS median_amount
FROM silver_bills WHERE bill_amount IS NOT NULL GROUP BY store_id"""

HOURLY_ORPHANS_SQL = f"""WITH {SILVER_FOOTFALL_CTE}, {SILVER_BILLS_CTE}, {HOURLY_CTE}
SELECT h.store_id, h.trade_date, h.hour, h.bills, h.revenue FROM hourly h
WHERE NOT EXISTS (SELECT 1 FROM silver_footfall f
                  WHERE f.store_id = h.store_id AND f.trade_date = h.trade_date AND f.hour = h.hour)"""

LATEST_FOOTFALL_READINGS_SQL = f"""WITH h AS (SELECT *, {_FOOTFALL_HASH} AS _row_hash FROM footfall)
SELECT store_id, trade_date, hour, counter_status, footfall, received_at, _row_hash, copies FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, trade_date, hour
                                 ORDER BY received_at DESC NULLS LAST, _row_hash) AS rn,
           CAST(COUNT(*) OVER (PARTITION BY store_id, trade_date, hour) AS BIGINT) AS copies
    FROM h
) WHERE rn = 1"""

LATEST_BILL_VERSIONS_SQL = f"""WITH h AS (SELECT *, {_BILL_HASH} AS _row_hash FROM bills)
SELECT bill_id, store_id, bill_ts, items, bill_amount, received_at, _row_hash, copies FROM (
    SELECT *, row_number() OVER (PARTITION BY bill_id ORDER BY received_at DESC NULLS LAST, _row_hash) AS rn,
           CAST(COUNT(*) OVER (PARTITION BY bill_id) AS BIGINT) AS copies
    FROM h
) WHERE rn = 1"""

DUPLICATE_BILL_IDS_SQL = """SELECT bill_id, CAST(COUNT(*) AS BIGINT) AS rows FROM bills GROUP BY bill_id HAVING COUNT(*) > 1"""

CONFLICTING_BILL_COPIES_SQL = """SELECT bill_id, CAST(COUNT(*) AS BIGINT) AS copies,
       CAST(COUNT(DISTINCT (store_id, bill_ts, items, bill_amount)) AS BIGINT) AS versions,
       MIN(received_at) AS first_received, MAX(received_at) AS last_received
FROM bills WHERE bill_id IS NOT NULL GROUP BY bill_id
HAVING COUNT(DISTINCT (store_id, bill_ts, items, bill_amount)) >= 2"""

FOOTFALL_CONFLICTING_READINGS_SQL = """SELECT store_id, trade_date, hour, CAST(COUNT(*) AS BIGINT) AS readings,
       CAST(COUNT(DISTINCT (counter_status, footfall)) AS BIGINT) AS versions,
       MIN(received_at) AS first_received, MAX(received_at) AS last_received
FROM footfall GROUP BY store_id, trade_date, hour
HAVING COUNT(DISTINCT (counter_status, footfall)) >= 2"""

ROW_HASH_COLLISIONS_SQL = f"""SELECT _row_hash, CAST(COUNT(DISTINCT (bill_id, store_id, bill_ts, items, bill_amount)) AS BIGINT) AS variants,
       CAST(COUNT(*) AS BIGINT) AS rows
FROM (SELECT *, {_BILL_HASH} AS _row_hash FROM bills) GROUP BY _row_hash
HAVING COUNT(DISTINCT (bill_id, store_id, bill_ts, items, bill_amount)) >= 2"""


def _profile(feed: str, column: str, parser: str) -> str:
    parsed = _p(parser, column)
    return (
        f"SELECT '{feed}' AS feed, '{column}' AS column_name, CAST(COUNT({column}) AS BIGINT) AS non_null, "
        f"CAST(COUNT(*) FILTER (WHERE {column} IS NOT NULL AND ({parsed}) IS NULL) AS BIGINT) AS failed, "
        f"CAST(COUNT(DISTINCT {column}) FILTER (WHERE {column} IS NOT NULL AND ({parsed}) IS NULL) AS BIGINT) "
        f"AS distinct_failed FROM {feed}"
    )


UNPARSEABLE_VALUE_PROFILE_SQL = "\nUNION ALL ".join(
    [
        _profile("footfall", "trade_date", _DATE),
        _profile("footfall", "hour", _INT),
        _profile("footfall", "footfall", _INT),
        _profile("bills", "bill_ts", _TS),
        _profile("bills", "items", _INT),
        _profile("bills", "bill_amount", _DOUBLE),
    ]
)

STORE_REFERENCE_ISSUES_SQL = """WITH ids AS (
    SELECT store_id FROM footfall WHERE store_id IS NOT NULL
    UNION SELECT store_id FROM bills WHERE store_id IS NOT NULL
),
looked AS (
    SELECT i.store_id,
           CASE WHEN NOT EXISTS (SELECT 1 FROM stores s WHERE s.store_id = i.store_id) THEN 'no_store'
                WHEN NOT EXISTS (SELECT 1 FROM stores s WHERE s.store_id = i.store_id AND s.city IS NOT NULL)
                THEN 'no_city' END AS issue
    FROM ids i
)
SELECT l.store_id, l.issue,
       CAST((SELECT COUNT(*) FROM footfall f WHERE f.store_id = l.store_id) AS BIGINT) AS footfall_rows,
       CAST((SELECT COUNT(*) FROM bills b WHERE b.store_id = l.store_id) AS BIGINT) AS bill_rows
FROM looked l WHERE l.issue IS NOT NULL"""

LATE_BILL_REPORT_SQL = f"""WITH b AS (
    SELECT store_id,
           (epoch_us(received_at) - epoch_us(date_trunc('hour', {_p(_TS, 'bill_ts')}) + INTERVAL 1 HOUR)) / 3600000000.0 AS d
    FROM bills WHERE store_id IS NOT NULL
)
SELECT store_id, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE d > 1) AS BIGINT) AS late_rows,
       CAST(COUNT(*) FILTER (WHERE d > 24) AS BIGINT) AS very_late_rows,
       CAST(MAX(d) AS DOUBLE) AS max_delay_hours
FROM b WHERE d IS NOT NULL GROUP BY store_id"""

SENSOR_HEALTH_BY_STORE_SQL = f"""WITH {SILVER_FOOTFALL_CTE}
SELECT store_id, CAST(COUNT(*) AS BIGINT) AS readings,
       CAST(COUNT(*) FILTER (WHERE footfall > 0) AS BIGINT) AS usable,
       CAST(COUNT(*) FILTER (WHERE counter_status = 'OFFLINE') AS BIGINT) AS offline,
       CAST(COUNT(*) FILTER (WHERE footfall_raw = 'ERR') AS BIGINT) AS err,
       CAST(COUNT(*) FILTER (WHERE footfall > 0) AS DOUBLE) / COUNT(*) AS usable_share
FROM silver_footfall GROUP BY store_id"""

SENSOR_OUTAGE_RUNS_SQL = f"""WITH {SILVER_FOOTFALL_CTE},
days AS (SELECT DISTINCT store_id, trade_date FROM silver_footfall WHERE trade_date IS NOT NULL),
cells AS (SELECT d.store_id, d.trade_date, h.hour FROM days d, range(10, 22) AS h(hour)),
dark AS (
    SELECT c.* FROM cells c WHERE NOT EXISTS (
        SELECT 1 FROM silver_footfall f
        WHERE f.store_id IS NOT DISTINCT FROM c.store_id AND f.trade_date = c.trade_date
          AND f.hour = c.hour AND f.footfall > 0)
),
grp AS (
    SELECT *, hour - row_number() OVER (PARTITION BY store_id, trade_date ORDER BY hour) AS g FROM dark
)
SELECT store_id, trade_date, CAST(MIN(hour) AS INTEGER) AS first_hour, CAST(MAX(hour) AS INTEGER) AS last_hour,
       CAST(MAX(hour) - MIN(hour) + 1 AS INTEGER) AS hours
FROM grp GROUP BY store_id, trade_date, g HAVING COUNT(*) >= 3"""

MISSING_FOOTFALL_HOURS_SQL = f"""WITH {SILVER_FOOTFALL_CTE},
bounds AS (SELECT MIN(trade_date) AS lo, MAX(trade_date) AS hi FROM silver_footfall),
dates AS (SELECT CAST(d AS DATE) AS trade_date FROM bounds, range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY) AS r(d)),
cand AS (SELECT s.store_id, d.trade_date, CAST(h.hour AS INTEGER) AS hour
         FROM stores s, dates d, range(10, 22) AS h(hour))
SELECT c.store_id, c.trade_date, c.hour FROM cand c
WHERE NOT EXISTS (SELECT 1 FROM silver_footfall f
                  WHERE f.store_id = c.store_id AND f.trade_date = c.trade_date AND f.hour = c.hour)"""

ORPHAN_BILL_HOURS_SQL = HOURLY_ORPHANS_SQL

FEED_CSV_ROUNDTRIP_SQL = """SELECT bill_id, store_id, bill_ts, items, bill_amount,
       strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') AS received_at
FROM bills"""

OVERWRITE_LAYER_RERUN_SQL = "SELECT store_id, trade_date, hour, counter_status, footfall, received_at FROM footfall"

# ---------------------------------------------------------------- synthetic load

_SYN_STORES = """syn AS (
    SELECT i AS store_index, printf('SYN%06d', i + 1) AS store_id,
           printf('CITY%02d', i % 6) AS city, CASE WHEN i % 2 = 0 THEN 'Mall' ELSE 'High Street' END AS format
    FROM range((SELECT COUNT(*) FROM stores)) AS r(i)
)"""
_SYN_GRID = _SYN_STORES + """,
grid AS (
    SELECT s.store_index, s.store_id, CAST(DATE '2026-03-02' + CAST(c // 12 AS INTEGER) AS DATE) AS trade_date,
           CAST(10 + c % 12 AS INTEGER) AS hour, CAST(s.store_index * 1080 + c AS BIGINT) AS cell_ordinal
    FROM syn s, range(1080) AS r(c)
),
traffic AS (
    SELECT *, CAST(ROUND(30 * CASE WHEN hour BETWEEN 18 AND 20 THEN 1.8 WHEN hour BETWEEN 14 AND 16 THEN 0.6 ELSE 1.0 END
                           * CASE WHEN isodow(trade_date) IN (6, 7) THEN 1.6 ELSE 1.0 END, 0) AS INTEGER) AS visitors
    FROM grid
)"""

SYNTH_STORE_DIMENSION_SQL = f"WITH {_SYN_STORES} SELECT store_id, city, format FROM syn"
CELL_ORDINAL_SQL = f"WITH {_SYN_GRID} SELECT store_id, trade_date, hour, cell_ordinal FROM grid"
CALENDAR_WEIGHTED_TRAFFIC_SQL = f"WITH {_SYN_GRID} SELECT store_id, trade_date, hour, visitors FROM traffic"
INJECT_COUNTER_FAULTS_SQL = f"""WITH {_SYN_GRID}
SELECT store_id, strftime(trade_date, '%Y-%m-%d') AS trade_date, CAST(hour AS VARCHAR) AS hour,
       CASE WHEN cell_ordinal % 54 = 0 THEN 'OFFLINE' ELSE 'OK' END AS counter_status,
       CASE WHEN cell_ordinal % 54 = 0 THEN '0'
            WHEN cell_ordinal % 54 = 1 OR cell_ordinal % 216 = 2 THEN 'ERR'
            ELSE CAST(visitors AS VARCHAR) END AS footfall
FROM traffic"""

STORE_HOUR_GRID_SQL = """SELECT s.store_id, CAST(DATE '2026-03-02' + CAST(d AS INTEGER) AS DATE) AS trade_date,
       CAST(h AS INTEGER) AS hour, CAST(d AS INTEGER) AS day_index
FROM stores s, range(90) AS r(d), range(10, 22) AS t(h)"""

EXPAND_BILL_COUNTS_SQL = f"""WITH {SILVER_BILLS_CTE}, {HOURLY_CTE}
SELECT printf('%s-%s-%02d-%05d', store_id, strftime(trade_date, '%Y%m%d'), hour, m) AS bill_id,
       store_id,
       CAST(trade_date AS TIMESTAMP) + to_hours(hour) + to_minutes(m % 60) AS bill_ts,
       CAST(m AS INTEGER) AS m
FROM hourly, range(1, bills + 1) AS r(m)
WHERE trade_date IS NOT NULL AND hour IS NOT NULL AND bills > 0"""

INJECT_DUPLICATE_BILLS_SQL = f"""WITH expanded AS ({EXPAND_BILL_COUNTS_SQL}),
pos AS (SELECT store_id, row_number() OVER (ORDER BY store_id) - 1 AS idx FROM (SELECT DISTINCT store_id FROM stores)),
keyed AS (
    SELECT e.*, p.idx * 90 + date_diff('day', DATE '2026-03-02', CAST(e.bill_ts AS DATE)) AS k
    FROM expanded e LEFT JOIN pos p ON e.store_id = p.store_id
)
SELECT bill_id, store_id, bill_ts, m FROM keyed
UNION ALL
SELECT bill_id, store_id, bill_ts, m FROM keyed
WHERE hour(bill_ts) = 12 AND m = 1 AND k % 8 = 3 AND k < 1040"""

INJECT_INVALID_BILLS_SQL = """WITH pos AS (SELECT store_id, row_number() OVER (ORDER BY store_id) - 1 AS idx FROM stores),
n AS (SELECT COUNT(*) AS n FROM stores),
planted AS (
    SELECT j, printf('B9%06d', j) AS bill_id,
           CASE WHEN j < 75 THEN 'ST-UNKNOWN' ELSE (SELECT store_id FROM pos WHERE idx = j % n.n) END AS store_id,
           printf('%s %02d:15:00', strftime(DATE '2026-03-02' + CAST(j % 28 AS INTEGER), '%Y-%m-%d'),
                  CASE WHEN j < 75 THEN 11 + j % 9 ELSE 3 + j % 3 END) AS bill_ts,
           CAST(1 + j % 8 AS VARCHAR) AS items,
           printf('%.2f', CAST(400 + j % 900 AS DOUBLE)) AS bill_amount
    FROM range(135) AS r(j), n
)
SELECT bill_id, store_id, bill_ts, items, bill_amount FROM bills
UNION ALL SELECT bill_id, store_id, bill_ts, items, bill_amount FROM planted"""

# Every job with a reference statement, by job name.
REFERENCE_SQL: dict[str, str] = {
    "build_store_hour": BUILD_STORE_HOUR_SQL,
    "store_conversion_ranking": STORE_CONVERSION_RANKING_SQL,
    "top_conversion_stores": TOP_CONVERSION_STORES_SQL,
    "weekday_weekend_conversion": WEEKDAY_WEEKEND_CONVERSION_SQL,
    "top_revenue_hours": TOP_REVENUE_HOURS_SQL,
    "store_hour_preview": STORE_HOUR_PREVIEW_SQL,
    "store_daily_summary": STORE_DAILY_SUMMARY_SQL,
    "city_format_conversion": CITY_FORMAT_CONVERSION_SQL,
    "hour_of_day_profile": HOUR_OF_DAY_PROFILE_SQL,
    "conversion_rollup": CONVERSION_ROLLUP_SQL,
    "weekday_hour_heatmap": WEEKDAY_HOUR_HEATMAP_SQL,
    "weekly_store_trend": WEEKLY_STORE_TREND_SQL,
    "store_rank_in_city": STORE_RANK_IN_CITY_SQL,
    "cumulative_store_revenue": CUMULATIVE_STORE_REVENUE_SQL,
    "rolling_7day_conversion": ROLLING_7DAY_CONVERSION_SQL,
    "revenue_per_visitor": REVENUE_PER_VISITOR_SQL,
    "peak_hour_per_store": PEAK_HOUR_PER_STORE_SQL,
    "low_conversion_hours": LOW_CONVERSION_HOURS_SQL,
    "gold_row_counts": GOLD_ROW_COUNTS_SQL,
    "reconcile_bill_counts": RECONCILE_BILL_COUNTS_SQL,
    "reconcile_revenue": RECONCILE_REVENUE_SQL,
    "store_hour_columns_check": STORE_HOUR_COLUMNS_CHECK_SQL,
    "store_hour_checks": STORE_HOUR_CHECKS_SQL,
    "duplicate_store_hour_keys": DUPLICATE_STORE_HOUR_KEYS_SQL,
    "footfall_status_counts": FOOTFALL_STATUS_COUNTS_SQL,
    "reject_reason_counts": REJECT_REASON_COUNTS_SQL,
    "cleaning_audit": CLEANING_AUDIT_SQL,
    "hourly_bill_totals": HOURLY_BILL_TOTALS_SQL,
    "basket_metrics": BASKET_METRICS_SQL,
    "median_bill_amount_by_store": MEDIAN_BILL_AMOUNT_BY_STORE_SQL,
    "latest_footfall_readings": LATEST_FOOTFALL_READINGS_SQL,
    "latest_bill_versions": LATEST_BILL_VERSIONS_SQL,
    "duplicate_bill_ids": DUPLICATE_BILL_IDS_SQL,
    "conflicting_bill_copies": CONFLICTING_BILL_COPIES_SQL,
    "footfall_conflicting_readings": FOOTFALL_CONFLICTING_READINGS_SQL,
    "row_hash_collisions": ROW_HASH_COLLISIONS_SQL,
    "unparseable_value_profile": UNPARSEABLE_VALUE_PROFILE_SQL,
    "store_reference_issues": STORE_REFERENCE_ISSUES_SQL,
    "late_bill_report": LATE_BILL_REPORT_SQL,
    "sensor_health_by_store": SENSOR_HEALTH_BY_STORE_SQL,
    "sensor_outage_runs": SENSOR_OUTAGE_RUNS_SQL,
    "missing_footfall_hours": MISSING_FOOTFALL_HOURS_SQL,
    "orphan_bill_hours": ORPHAN_BILL_HOURS_SQL,
    "synth_store_dimension": SYNTH_STORE_DIMENSION_SQL,
    "cell_ordinal": CELL_ORDINAL_SQL,
    "calendar_weighted_traffic": CALENDAR_WEIGHTED_TRAFFIC_SQL,
    "inject_counter_faults": INJECT_COUNTER_FAULTS_SQL,
    "store_hour_grid": STORE_HOUR_GRID_SQL,
    "expand_bill_counts": EXPAND_BILL_COUNTS_SQL,
    "inject_duplicate_bills": INJECT_DUPLICATE_BILLS_SQL,
    "inject_invalid_bills": INJECT_INVALID_BILLS_SQL,
}
