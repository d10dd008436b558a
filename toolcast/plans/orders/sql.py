"""DuckDB reference queries for the expected output of the order jobs."""

from toolcast.plans.sql import CORRECTED_LEDGER, EXPORT_SPANS_CTE, decode_hex_sql

_CLEAN_SERIALS = f"""
entered AS (
    SELECT DISTINCT client_key, clientguid, upper(replace(replace(serialnumber, ' ', ''), 'USED', '')) AS serial_raw
    FROM order_lines WHERE serialnumber IS NOT NULL),
pieces AS (
    SELECT *, string_split(serial_raw, '-') AS piece,
        left(regexp_replace(serial_raw, '[-_+=.`/;*~]', '', 'g'), 12) AS stripped
    FROM entered),
cuts AS (
    SELECT client_key, clientguid, serial_raw, CASE
        WHEN len(piece) = 1 THEN if(length(serial_raw) IN (13, 14), stripped, serial_raw)
        WHEN length(piece[1]) IN (3, 6, 7) THEN stripped
        ELSE piece[if(length(piece[1]) > length(piece[2]), 1, 2)] END AS serial_cut
    FROM pieces),
scans AS (SELECT *, upper(left(translate({decode_hex_sql("serial_cut")}, '-. ', ''), 12)) AS scanned FROM cuts),
clean_serials AS (
    SELECT * EXCLUDE (scanned), CASE
        WHEN length(serial_cut) = 12 THEN serial_cut
        WHEN length(serial_cut) >= 20 AND regexp_full_match(scanned, '[A-Z0-9]*') THEN scanned END AS serial_adj
    FROM scans)"""

_PROFILES = """
orders_of_buyers AS (
    SELECT DISTINCT h.clientguid AS order_guid, completedate, a.*, replace(left(birthdate, 10), '-', '') AS born,
        (strftime(completedate, '%Y%m%d')::BIGINT - if(regexp_full_match(born, '[0-9]+'), try_cast(born AS BIGINT),
            NULL)) // 10000 AS years
    FROM order_headers h JOIN accounts a ON a.client_key = h.client_key AND a.clientguid = custidclientguid
    WHERE completedate IS NOT NULL),
profiles AS (
    SELECT client_key, order_guid, year(completedate)::INT AS order_year, month(completedate)::INT AS order_month,
        quarter(completedate)::INT AS order_quarter,
        coalesce(if(custtypeid = 4 AND positiontypeid = 157, shopref, NULL), clientguid) AS guid,
        if(custtypeid = 3, clientguid, if(custtypeid = 4, shopref, NULL)) AS shopguid,
        if(positiontypeid = 157 OR custtypeid = 3, 1, 0) AS shopowner, callday,
        coalesce((SELECT max(shoptype) FROM accounts s WHERE s.client_key = b.client_key AND s.clientguid = b.shopref),
            'none')
            AS shop_type,
        if(custtypeid = 4, if(years BETWEEN 18 AND 100, years, 0), -1)::INT AS age
    FROM orders_of_buyers b)"""

_SOURCE_LINES = """
source_lines AS (
    SELECT DISTINCT l.client_key AS bpn, custidclientguid AS buyer_guid, completedate, item AS item_sku,
        if(linetypeid = 1, 'SALE', 'TRADEIN') AS linetype, listprice AS sale_list_price,
        miscallowance AS discount_amount,
        line[1:2] AS family, line[3:4] AS major, line[5:6] AS minor, curr_item_price AS item_price, base_model, tier,
        MAP {'100': 'Canada', '130': 'U.S.', '387': 'U.K.'}[company] AS country,
        h.clientguid AS order_guid, l.clientguid AS line_guid
    FROM (SELECT DISTINCT * FROM order_lines) l
    JOIN (SELECT DISTINCT * FROM order_headers) h ON h.client_key = l.client_key AND h.clientguid = orderidclientguid
    JOIN (SELECT DISTINCT * FROM order_line_types) t ON t.client_key = l.client_key AND orderdetailid = l.clientguid
    JOIN (SELECT DISTINCT * FROM accounts) buyer ON buyer.client_key = l.client_key
        AND buyer.clientguid = custidclientguid
    JOIN (SELECT DISTINCT * FROM accounts) shop ON shop.client_key = l.client_key AND shop.clientguid = buyer.shopref
    JOIN item_catalog ON item = partnumber
    LEFT JOIN franchises f ON f.client_key = l.client_key
    WHERE [l.isdeleted, h.isdeleted, t.isdeleted, buyer.isdeleted, shop.isdeleted, buyer.addr_isdeleted] = [0, 0, 0, 0,
        0, 0]
        AND completedate IS NOT NULL AND orderstatus = 10 AND ordertypeid = 4 AND quantity > 0 AND linetypeid IN (1, 6)
        AND NOT (item = 'EEMS343H' AND coalesce(curr_item_price, 1642) = 1642)
        AND (upper(buyer.name1) NOT LIKE 'WALK%CASH%' OR upper(buyer.name2) NOT LIKE 'WALK%CASH%'))"""

_LEDGER_ROWS = f"""{_SOURCE_LINES}, {_PROFILES}, {_CLEAN_SERIALS}, {EXPORT_SPANS_CTE},
ledger_rows AS (
    SELECT DISTINCT bpn, guid, item_sku, serial_raw AS serialnumber_raw, serial_cut AS serialnumber_cut,
        serial_adj AS serialnumber_adj, completedate, order_year, order_month, order_quarter, age, callday, shop_type,
        shopguid, shopowner, linetype, sale_list_price, discount_amount, family, major, minor, item_price, base_model,
        tier, country, first_purchase_year, order_year - first_purchase_year AS time_gap,
        NULL::VARCHAR AS serialnumber_fuzzy, buyer.partyid, shop.partyid AS shoppartyid
    FROM source_lines l
    JOIN profiles p ON p.client_key = bpn AND p.order_guid = l.order_guid
    LEFT JOIN clean_serials s ON s.client_key = bpn AND s.clientguid = line_guid
    LEFT JOIN export_spans ON user_id = bpn || '-' || guid
    LEFT JOIN party_links buyer ON buyer.clientkey = bpn AND buyer.clientguid = guid
    LEFT JOIN party_links shop ON shop.clientkey = bpn AND shop.clientguid = shopguid)"""

CLEANED_SERIALS = f"WITH {_CLEAN_SERIALS} SELECT * FROM clean_serials"

BUYER_PROFILES = f"WITH {_PROFILES} SELECT * FROM profiles"

FLAT_ORDER_LINES = f"WITH {_SOURCE_LINES} SELECT DISTINCT * EXCLUDE (order_guid, line_guid) FROM source_lines"

FIRST_PURCHASE_GAPS = f"""
WITH {_PROFILES}, {EXPORT_SPANS_CTE},
users AS (
    SELECT DISTINCT h.client_key, clientguid AS order_guid, completedate,
        h.client_key || '-' || coalesce(guid, custidclientguid) AS user_id
    FROM order_headers h LEFT JOIN profiles p ON p.client_key = h.client_key AND p.order_guid = clientguid
    WHERE completedate IS NOT NULL)
SELECT client_key, order_guid, user_id, first_purchase_year, (year(completedate) - first_purchase_year)::INT AS time_gap
FROM users LEFT JOIN export_spans USING (user_id)"""

REBUILT_LEDGER_WITHOUT_IDS = f"WITH {_LEDGER_ROWS} SELECT * FROM ledger_rows"

RELOADED_LEDGER = f"""
WITH {_LEDGER_ROWS}
SELECT bpn, guid, partyid, shopguid, shoppartyid, item_sku, linetype, completedate
FROM order_ledger WHERE completedate < DATE '2023-05-01'
UNION
SELECT bpn, guid, partyid, shopguid, shoppartyid, item_sku, linetype, completedate
FROM ledger_rows WHERE completedate >= DATE '2023-05-01'
"""

BEST_KNOWN_SERIALS = f"WITH {CORRECTED_LEDGER} SELECT idx, serialnumber_adj, serial AS serialnumber_fuzzy FROM corrected"

FIRST_PURCHASE_YEARS = (
    f"WITH {EXPORT_SPANS_CTE} SELECT user_id, first_purchase_year FROM export_spans"
)
