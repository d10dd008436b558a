"""DuckDB queries for the expected state of the streaming tables after all input is processed."""

from toolcast.plans.sql import EXPORT_SPANS_CTE, STATUS_RECORDS

LOADED_ORDER_LINES = """
SELECT DISTINCT l.client_key, l.clientguid AS line_guid, custidclientguid AS buyer_guid, completedate,
    if(linetypeid = 1, 'SALE', 'TRADEIN') AS linetype, item AS item_sku, curr_item_price AS item_price, base_model
FROM (SELECT DISTINCT * FROM order_lines) l
JOIN (SELECT DISTINCT * FROM order_headers) h ON h.client_key = l.client_key AND h.clientguid = orderidclientguid
JOIN order_line_types t ON t.client_key = l.client_key AND orderdetailid = l.clientguid
JOIN item_catalog ON item = partnumber
WHERE l.isdeleted = 0 AND h.isdeleted = 0 AND t.isdeleted = 0 AND orderstatus = 10 AND ordertypeid = 4
    AND completedate IS NOT NULL AND quantity > 0 AND linetypeid IN (1, 6)"""

ORDER_TOTALS = """
SELECT h.client_key, h.clientguid AS order_guid, completedate, count(*) AS line_count, sum(quantity)::BIGINT AS units,
    coalesce(sum(quantity * listprice::DECIMAL(28, 2)), 0)::DECIMAL(28, 2) AS list_total,
    coalesce(sum(miscallowance), 0)::DECIMAL(28, 2) AS discount_total
FROM (SELECT DISTINCT * FROM order_headers) h
JOIN (SELECT DISTINCT * FROM order_lines) l ON l.client_key = h.client_key AND orderidclientguid = h.clientguid
WHERE h.isdeleted = 0 AND orderstatus = 10 AND ordertypeid = 4 AND completedate IS NOT NULL
    AND l.isdeleted = 0 AND quantity > 0
GROUP BY ALL"""

FIRST_PURCHASES = f"WITH {EXPORT_SPANS_CTE} SELECT * FROM export_spans"

DEVICE_RELEASE_STATE = f"""
WITH {STATUS_RECORDS}
SELECT deviceid, release_code, recordid, bundleupdatedate, subscribedstatus,
    count(*) OVER (PARTITION BY deviceid, release_code) AS record_count, serial AS serialnumber
FROM records WHERE deviceid IS NOT NULL AND release_code IS NOT NULL AND bundleupdatedate IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY deviceid, release_code ORDER BY bundleupdatedate DESC, recordid DESC) = 1"""

SERIAL_CORRECTIONS = """
SELECT g.idx, max(serialnumber_guess) AS serialnumber_fuzzy, count(DISTINCT serialnumber_guess) AS guesses,
    CASE WHEN l.idx IS NULL THEN 'orphan' WHEN serialnumber_adj IS NULL THEN 'filled'
        WHEN serialnumber_adj = serialnumber_fuzzy THEN 'confirmed' ELSE 'corrected' END AS outcome
FROM serial_guesses g LEFT JOIN order_ledger l ON l.idx = g.idx
WHERE serialnumber_guess IS NOT NULL GROUP BY g.idx, l.idx, serialnumber_adj"""

PARTY_DEVICE_STATE = """
SELECT partyid, min(completedate) OVER history AS first_di_purchase, count(*) OVER history AS di_purchased,
    completedate, bpn, shoppartyid, base_model, tier, item_price, lag(base_model) OVER history AS previous_model
FROM order_ledger WHERE base_model IS NOT NULL AND partyid IS NOT NULL AND shoppartyid IS NOT NULL
WINDOW history AS (PARTITION BY partyid ORDER BY completedate, idx)
QUALIFY lead(idx) OVER history IS NULL"""

TRAILING_SPEND = """
SELECT partyid, (date_trunc('month', completedate) + to_months(ahead::INT))::DATE AS date_predict, family,
    count(*) AS row_count, coalesce(sum(item_price), 0)::DECIMAL(28, 2) AS spend
FROM order_ledger, range(0, 6) t(ahead)
WHERE partyid IS NOT NULL AND shoppartyid IS NOT NULL AND major IS NOT NULL AND base_model IS NULL
    AND family IN ('TS', 'PT', 'HT', 'ES', 'DI') AND date_predict - completedate::DATE BETWEEN 1 AND 89
GROUP BY ALL"""

SHOP_MONTHLY_ACTIVITY = """
SELECT shoppartyid, date_trunc('month', completedate)::DATE AS order_month, count(DISTINCT partyid) AS technicians,
    count(DISTINCT partyid) FILTER (linetype = 'SALE' AND base_model IS NOT NULL) AS device_buyers,
    count(*) AS row_count
FROM order_ledger WHERE partyid IS NOT NULL AND shoppartyid IS NOT NULL GROUP BY ALL"""
