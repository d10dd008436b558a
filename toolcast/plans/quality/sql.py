"""DuckDB reference queries for the expected output of the data quality checks."""

from toolcast.plans.sql import (
    CORRECTED_LEDGER,
    EXPORT_SPANS_CTE,
    FEATURE_VALUES_CTE,
    LEADS,
    MONTHLY_TABLES,
    STATUS_RECORDS,
    YEARLY_TABLES_CTE,
)

_COMPLETED = """
completed AS (SELECT DISTINCT * FROM order_headers WHERE isdeleted = 0 AND orderstatus = 10 AND ordertypeid = 4)"""

_ORDER_COUNT = """
    (SELECT count(*) FROM completed c WHERE c.client_key = a.client_key
        AND custidclientguid = a.clientguid) AS order_count"""

LINE_VALIDATION_RESULTS = f"""
WITH {_COMPLETED}
SELECT l.client_key, l.clientguid, CASE
    WHEN l.isdeleted IS DISTINCT FROM 0 THEN 'deleted_line'
    WHEN coalesce(quantity, 0) <= 0 THEN 'bad_quantity'
    WHEN NOT EXISTS (FROM order_headers o WHERE o.client_key = l.client_key AND o.clientguid = orderidclientguid)
        THEN 'no_header'
    WHEN completedate IS NULL THEN 'not_completed'
    WHEN NOT EXISTS (FROM order_line_types t WHERE t.client_key = l.client_key AND orderdetailid = l.clientguid
        AND t.isdeleted = 0 AND linetypeid IN (1, 6)) THEN 'no_line_type'
    WHEN NOT EXISTS (FROM item_catalog WHERE item = partnumber
        AND NOT (item = 'EEMS343H' AND coalesce(curr_item_price, 1642) = 1642)) THEN 'unknown_item'
    WHEN b.clientguid IS NULL THEN 'no_buyer'
    WHEN NOT EXISTS (FROM accounts s WHERE s.client_key = l.client_key AND s.clientguid = b.shopref AND s.isdeleted = 0)
        THEN 'no_shop'
    WHEN coalesce(upper(name1) LIKE 'WALK%CASH%', true) AND coalesce(upper(name2) LIKE 'WALK%CASH%', true)
        THEN 'pseudo_customer'
    ELSE 'ok' END AS verdict, copies
FROM (SELECT *, count(*) AS copies FROM order_lines GROUP BY ALL) l
LEFT JOIN completed h ON h.client_key = l.client_key AND h.clientguid = orderidclientguid
LEFT JOIN (SELECT DISTINCT * FROM accounts WHERE isdeleted = 0 AND addr_isdeleted = 0) b
    ON b.client_key = l.client_key AND b.clientguid = custidclientguid"""

PSEUDO_CUSTOMERS = f"""
WITH {_COMPLETED},
tested AS (
    SELECT DISTINCT client_key, clientguid,
        len([n FOR n IN [name1, name2] IF NOT contains(upper(n), 'CASH')])
        + len([n FOR n IN [name1, name2] IF NOT starts_with(upper(n), 'WALK')]) AS passed
    FROM accounts)
SELECT client_key, clientguid, passed > 0 AS kept, passed = 4 AS kept_strict, {_ORDER_COUNT} FROM tested a"""

PARTY_LINK_STATUS = f"""
WITH {_COMPLETED},
pairs AS (SELECT client_key, clientguid FROM accounts UNION SELECT clientkey, clientguid FROM party_links),
counted AS (
    SELECT p.*, (p.client_key, p.clientguid) IN (SELECT (client_key, clientguid) FROM accounts) AS in_accounts,
        count(clientkey) AS link_rows, count(DISTINCT partyid) AS parties
    FROM pairs p LEFT JOIN party_links l ON clientkey = p.client_key AND l.clientguid = p.clientguid
    GROUP BY p.client_key, p.clientguid)
SELECT *, CASE WHEN parties = 0 THEN 'unlinked' WHEN parties > 1 THEN 'conflict' WHEN link_rows > 1 THEN 'repeated'
    ELSE 'ok' END AS status, {_ORDER_COUNT}
FROM counted a"""

LATE_ORDERS = f"""
WITH {_COMPLETED}
SELECT client_key, date_trunc('month', completedate)::DATE AS order_month, count(*) AS order_count,
    count(*) FILTER (date_diff('month', completedate, syncdate) < 1) AS on_time,
    count(*) FILTER (date_diff('month', completedate, syncdate) = 1) AS caught_by_reload,
    count(*) FILTER (date_diff('month', completedate, syncdate) > 1) AS missed,
    max(syncdate::DATE - completedate::DATE)::INT AS max_delay_days
FROM completed WHERE completedate IS NOT NULL GROUP BY ALL"""

LEDGER_NULLS = """
WITH cells AS (
    SELECT bpn, year(completedate)::INT AS order_year, base_model,
        unnest(['partyid', 'shoppartyid', 'shopguid', 'callday', 'country', 'family', 'major', 'item_price', 'tier',
            'serialnumber_adj']) AS column_name,
        unnest([partyid IS NULL, shoppartyid IS NULL, shopguid IS NULL, callday IS NULL, country IS NULL,
            family IS NULL,
            major IS NULL, item_price IS NULL, tier IS NULL, serialnumber_adj IS NULL]) AS missing
    FROM order_ledger),
marked AS (SELECT *, base_model IS NOT NULL OR column_name NOT IN ('tier', 'serialnumber_adj') AS checked FROM cells)
SELECT bpn, order_year, column_name, count(*) FILTER (checked) AS checked_rows,
    count(*) FILTER (checked AND missing) AS null_rows, null_rows / nullif(checked_rows, 0) AS null_share
FROM marked GROUP BY bpn, order_year, column_name"""

SERIAL_COVERAGE = f"""
WITH {CORRECTED_LEDGER}, {STATUS_RECORDS}, {LEADS}
SELECT base_model, year(completedate)::INT AS order_year, count(*) AS device_rows, count(serial) AS with_serial,
    count(serial) FILTER (serial IS DISTINCT FROM serialnumber_adj) AS corrected,
    count(*) FILTER (serial IN (SELECT serial FROM records)) AS in_log,
    count(*) FILTER (serial IN (SELECT serial FROM leads)) AS in_opportunities
FROM corrected WHERE base_model IS NOT NULL GROUP BY ALL"""

FIRST_YEARS_COMPARED = f"""
WITH {EXPORT_SPANS_CTE},
recorded AS (
    SELECT bpn || '-' || guid AS user_id, min(year(completedate))::INT AS first_year FROM order_ledger GROUP BY ALL)
SELECT user_id, first_purchase_year AS export_first_year, first_year AS ledger_first_year,
    coalesce(['export_earlier', 'same_year', 'ledger_earlier'][2 + sign(first_purchase_year - first_year)],
        if(first_year IS NULL, 'export_only', 'ledger_only')) AS status
FROM export_spans FULL JOIN recorded USING (user_id)"""

MONTHLY_LABEL_BALANCE = f"""
WITH {MONTHLY_TABLES}
SELECT date_predict, count(partyid) AS snapshots, count(*) FILTER (label1 = 1) AS positives1,
    count(*) FILTER (label2 = 1) AS positives2, count(*) FILTER (label3 = 1) AS positives3, avg(label3) AS rate3,
    date_predict + INTERVAL 12 MONTH < DATE '2023-06-15' AS horizon3_closed
FROM months LEFT JOIN snapshots USING (date_predict) GROUP BY date_predict"""

YEARLY_LABEL_BALANCE = f"""
WITH {YEARLY_TABLES_CTE}
SELECT year_predict, label, count(*) AS candidates, count(*) FILTER (c.di_purchased > 0) AS with_history,
    count(w.di_purchased) AS kept
FROM candidates c LEFT JOIN winners w USING (partyid, year_predict, rn, label) GROUP BY ALL"""

POSITIVES_BY_CAUSE = f"""
WITH {YEARLY_TABLES_CTE},
causes AS (
    SELECT year, linetype = 'SALE' AS is_sale, EXISTS (
        FROM purchases e WHERE e.partyid = p.partyid AND e.completedate::DATE = p.completedate::DATE
            AND e.rn < p.rn AND (e.rn = 1 OR e.linetype = 'SALE')) AS is_extra
    FROM purchases p WHERE rn > 1 AND year >= 2014)
SELECT year AS year_predict, count(*) AS positives, count(*) FILTER (is_sale AND NOT is_extra) AS repeat_purchases,
    count(*) FILTER (NOT is_sale) AS trade_ins, count(*) FILTER (is_sale AND is_extra) AS same_day_extras
FROM causes GROUP BY year"""

MOST_FREQUENT_KEYS = """
WITH cells AS (
    UNPIVOT (SELECT COLUMNS(['bpn', 'item_sku', 'partyid', 'serialnumber_adj', 'shoppartyid'])::TEXT FROM order_ledger)
    ON * INTO NAME key VALUE value)
SELECT key, (row_number() OVER (PARTITION BY key ORDER BY count(*) DESC, value))::INT AS list_rank, value,
    count(*) AS row_count, count(*) / (SELECT count(*) FROM order_ledger) AS share
FROM cells GROUP BY key, value QUALIFY list_rank <= 5"""

FEATURE_DRIFT = f"""
WITH {MONTHLY_TABLES}, product_lines AS (SELECT DISTINCT product_line FROM spend), {FEATURE_VALUES_CTE},
features AS (
    SELECT unnest(['gap_day', 'di_purchased', 'tech_0', 'tech_1', 'tech_2', 'tech_3']) AS feature
    UNION ALL FROM product_lines),
levels AS (
    SELECT feature, amount, count(*) FILTER (date_predict <= DATE '2021-05-01') AS old,
        count(*) FILTER (date_predict = DATE '2023-06-01') AS now
    FROM features LEFT JOIN feature_values USING (feature) GROUP BY ALL),
shares AS (
    SELECT *, sum(old) OVER (whole ORDER BY amount) / nullif(sum(old) OVER whole, 0)
        - sum(now) OVER (whole ORDER BY amount) / nullif(sum(now) OVER whole, 0) AS gap
    FROM levels WINDOW whole AS (PARTITION BY feature))
SELECT feature, sum(old)::BIGINT AS train_rows, sum(now)::BIGINT AS current_rows,
    sum(if(amount <> 0, old, 0))::BIGINT AS train_nonzero, sum(if(amount <> 0, now, 0))::BIGINT AS current_nonzero,
    max(abs(gap)) AS distance,
    if(train_nonzero > 0, if(current_nonzero > 0, 'used', 'gone'), if(current_nonzero > 0, 'new', 'unused')) AS status
FROM shares GROUP BY feature"""
