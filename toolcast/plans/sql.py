"""Shared CTEs and helpers for the DuckDB reference queries that define each job's expected output.

The queries live in the `sql` module next to each job, and the tests compare job output against them.
They favour simplicity over efficient joins, so they are only suitable for small datasets.
"""


def decode_hex_sql(hex_expr: str) -> str:
    """Return SQL that decodes a hex string as UTF-8, yielding null for invalid input."""
    return f"CASE WHEN regexp_full_match({hex_expr}, '([0-9A-Fa-f]{{2}})*') THEN try(decode(unhex({hex_expr}))) END"


def device_serial_sql(hex_expr: str) -> str:
    """Return SQL that decodes a hex string to a standard serial number, yielding null for invalid input."""
    return f"nullif(regexp_extract(upper({decode_hex_sql(hex_expr)}), '^[A-Z0-9]{{12}}$'), '')"


def date_prefix_sql(expr: str) -> str:
    """Return SQL that parses a string's leading yyyy-MM-dd date, yielding null for invalid input."""
    return f"""CASE WHEN regexp_matches({expr}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} NOT LIKE '0000%'
        THEN try_cast(left({expr}, 10) AS DATE) END"""


def monthly_tables_sql(ledger: str = "order_ledger") -> str:
    """Return the `shop_rows`, `months`, `devices`, `snapshots`, `spend` and `technicians` CTEs for a ledger."""
    return f"""
shop_rows AS (SELECT *, completedate::DATE AS day FROM {ledger} WHERE partyid IS NOT NULL AND shoppartyid IS NOT NULL),
months AS (
    SELECT m::DATE AS date_predict FROM generate_series(DATE '2013-01-01', DATE '2023-06-01', INTERVAL 1 MONTH) t(m)),
devices AS (SELECT * FROM shop_rows WHERE base_model IS NOT NULL),
outcomes AS (
    SELECT partyid, date_predict, min(completedate) AS first_di_purchase,
        count(*) FILTER (day <= date_predict) AS di_purchased,
        min(day) FILTER (day > date_predict) AS next_purchase,
        max((day > date_predict AND day <= date_predict + INTERVAL 3 MONTH)::INT) AS label1,
        max((day > date_predict AND day <= date_predict + INTERVAL 6 MONTH)::INT) AS label2,
        max((day > date_predict AND day <= date_predict + INTERVAL 12 MONTH)::INT) AS label3
    FROM devices, months GROUP BY ALL),
current_devices AS (
    SELECT * FROM devices JOIN months ON completedate < date_predict
    QUALIFY row_number() OVER (PARTITION BY partyid, date_predict ORDER BY completedate DESC, idx DESC) = 1),
snapshots AS (
    SELECT * EXCLUDE (idx, day), year(date_predict)::INT AS year_predict, (date_predict - day)::INT AS gap_day,
        row_number() OVER (ORDER BY date_predict, partyid) AS idx
    FROM current_devices JOIN outcomes USING (partyid, date_predict)),
spend AS (
    SELECT s.partyid, date_predict, s.idx, r.family,
        r.family || '_' || r.major || '_' || ((date_predict - day) // 90) AS product_line,
        coalesce(sum(r.item_price), 0)::DECIMAL(28, 2) AS spend
    FROM snapshots s JOIN shop_rows r ON r.partyid = s.partyid AND date_predict - day BETWEEN 1 AND 359
    WHERE r.base_model IS NULL AND r.family IN ('TS', 'PT', 'HT', 'ES', 'DI') AND r.major IS NOT NULL
    GROUP BY ALL),
shop_counts AS (
    SELECT s.shoppartyid, date_predict,
        count(DISTINCT partyid) FILTER (date_predict - day < 90) AS tech_0,
        count(DISTINCT partyid) FILTER (date_predict - day BETWEEN 90 AND 179) AS tech_1,
        count(DISTINCT partyid) FILTER (date_predict - day BETWEEN 180 AND 269) AS tech_2,
        count(DISTINCT partyid) FILTER (date_predict - day >= 270) AS tech_3
    FROM shop_rows s JOIN months ON date_predict > day AND date_predict <= day + 359 GROUP BY ALL),
technicians AS (
    SELECT partyid, date_predict, shoppartyid, idx, tech_0, tech_1, tech_2, tech_3
    FROM snapshots JOIN shop_counts USING (shoppartyid, date_predict))"""


MONTHLY_TABLES = monthly_tables_sql()

CORRECTED_LEDGER = """
corrected AS (
    SELECT *, coalesce((SELECT max(serialnumber_guess) FROM serial_guesses g WHERE g.idx = l.idx),
        serialnumber_adj) AS serial
    FROM order_ledger l)"""

STATUS_RECORDS = f"""
records AS (
    SELECT *, left(bundlenumber, 4) AS release_code, {device_serial_sql("deviceid")} AS serial,
        {date_prefix_sql("bundleupdatedate")} AS update_date
    FROM device_status_log)"""

LEADS = f"""
leads AS (SELECT *, {device_serial_sql("cartridgeelectronicserialnumber")} AS serial FROM opportunities)"""

RELEASE_UPDATES_CTE = f"""{STATUS_RECORDS},
last_records AS (
    SELECT * FROM records WHERE regexp_full_match(release_code, '(1[5-9]|2[0-2])[.][24]')
    QUALIFY bundleupdatedate = max(bundleupdatedate) OVER (PARTITION BY deviceid, release_code)),
updates AS (
    SELECT DISTINCT serial, '20' || release_code AS release_name, update_date FROM last_records
    WHERE serial IS NOT NULL AND year(update_date) - 2000 - try_cast(left(release_code, 2) AS INT) IN (0, 1))"""

SALES_CTE = """
sales AS (
    SELECT *, completedate::DATE AS day FROM order_ledger
    WHERE linetype = 'SALE' AND base_model IS NOT NULL AND partyid IS NOT NULL)"""

DEVICE_TRANSITIONS_CTE = f"""{SALES_CTE},
daily AS (
    SELECT * FROM sales QUALIFY row_number() OVER (PARTITION BY partyid, day ORDER BY completedate DESC, idx DESC) = 1),
moves AS (
    SELECT partyid, day, base_model, lead(base_model) OVER later AS next_model, lead(day) OVER later AS next_day
    FROM daily WINDOW later AS (PARTITION BY partyid ORDER BY day))"""

EXPORT_SPANS_CTE = """
export_spans AS (
    SELECT user_id, min(timestamp_ms) AS first_purchase_ms, max(timestamp_ms) AS last_purchase_ms,
        year(epoch_ms(min(timestamp_ms)))::INT AS first_purchase_year
    FROM purchase_export WHERE user_id IS NOT NULL AND timestamp_ms BETWEEN -62135596800000 AND 253402300799999
    GROUP BY user_id)"""

YEARLY_TABLES_CTE = """
purchases AS (
    SELECT *, year(completedate)::INT AS year,
        row_number() OVER (PARTITION BY partyid ORDER BY completedate, idx)::INT AS rn
    FROM order_ledger WHERE partyid IS NOT NULL AND base_model IS NOT NULL),
quiet AS (
    SELECT l.partyid, year(l.completedate) AS year
    FROM order_ledger l JOIN purchases p ON p.partyid = l.partyid AND rn = 1 AND l.completedate > p.completedate
    WHERE year(l.completedate) BETWEEN 2014 AND 2022 GROUP BY 1, 2 HAVING count(l.base_model) = 0),
negatives AS (
    SELECT partyid, y::INT AS year_predict, row_number() OVER (PARTITION BY partyid ORDER BY y)::INT AS rn,
        NOT bool_or(year = y) AS carried
    FROM quiet JOIN range(2014, 2023) t(y) ON year <= y GROUP BY partyid, y),
candidates AS (
    SELECT *, make_date(year_predict, 1, 1) AS date_predict,
        (SELECT count(*) FROM purchases p WHERE p.partyid = c.partyid AND year < year_predict) AS di_purchased
    FROM (SELECT partyid, year AS year_predict, rn, 1 AS label FROM purchases WHERE rn > 1 AND year >= 2014
        UNION ALL SELECT partyid, year_predict, rn, 0 FROM negatives) c),
winners AS (
    SELECT * FROM candidates WHERE di_purchased > 0
    QUALIFY row_number() OVER (PARTITION BY partyid, year_predict ORDER BY rn, label DESC) = 1),
examples AS (
    SELECT w.partyid, year_predict, w.rn, label, b.bpn, b.guid, b.shopguid, b.shoppartyid,
        p.item_sku, p.item_price, p.base_model, p.tier, p.completedate,
        (date_predict - p.completedate::DATE)::INT AS gap_day, di_purchased, date_predict
    FROM winners w
    JOIN purchases p ON p.partyid = w.partyid AND p.rn = di_purchased
    JOIN purchases b ON b.partyid = w.partyid AND b.rn = if(label = 1, w.rn, di_purchased))"""

# One row per snapshot and feature, including zeros. Requires the `monthly_tables_sql` CTEs and `product_lines`.
FEATURE_VALUES_CTE = """
dense AS (
    SELECT partyid, date_predict, label3, coalesce(COLUMNS('^(gap_day|di_purchased|tech_.)$'), 0)::DECIMAL(28, 2)
    FROM snapshots LEFT JOIN technicians USING (partyid, date_predict)),
feature_values AS (
    FROM (UNPIVOT dense ON COLUMNS(* EXCLUDE (partyid, date_predict, label3)) INTO NAME feature VALUE amount)
    UNION ALL
    SELECT partyid, date_predict, label3, product_line, coalesce(s.spend, 0)
    FROM snapshots CROSS JOIN product_lines LEFT JOIN spend s USING (partyid, date_predict, product_line))"""
