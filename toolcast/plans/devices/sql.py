"""DuckDB reference queries defining the expected output of the device jobs."""

from toolcast.plans.sql import (
    CORRECTED_LEDGER,
    LEADS,
    STATUS_RECORDS,
    SALES_CTE,
    RELEASE_UPDATES_CTE,
    decode_hex_sql,
)

CLASSIFIED_OPPORTUNITIES = f"""
WITH {LEADS},
models AS (
    SELECT ['ZEUS', 'VERUS', 'VERDICT', 'TRITON', 'MODIS', 'APOLLO', 'SOLUS', 'ETHOS', 'MICROSCAN', 'VANTAGE',
        'P1000'] AS names)
SELECT opportunityid, upgradedate,
    coalesce([name FOR name IN names IF contains(upper(platform), name)][1],
        if(upper(platform) = 'EEMS348', 'ZEUS', 'SOLUS'))
        AS base_model,
    [1, 1, 1, 2, 2, 3, 3, 4, 4, 4, 4][list_position(names, base_model)] AS tier,
    upper({decode_hex_sql("cartridgeelectronicserialnumber")}) AS serialnumber_tmp,
    serial AS serialnumber, translate(customerphone, '-', '') AS phonenumber_adj
FROM leads, models"""

OPPORTUNITY_OWNERS = f"""
WITH {LEADS}, {CORRECTED_LEDGER},
dealings AS (SELECT * FROM corrected WHERE base_model IS NOT NULL AND partyid IS NOT NULL),
last_sales AS (
    SELECT * FROM dealings WHERE linetype = 'SALE'
    QUALIFY row_number() OVER (PARTITION BY serial ORDER BY completedate DESC, idx DESC) = 1)
SELECT opportunityid, o.serial AS serialnumber,
    (SELECT count(DISTINCT partyid) FROM dealings d WHERE d.serial = o.serial AND d.linetype = 'SALE') AS buyers,
    partyid, shoppartyid, completedate AS sold_at,
    EXISTS (FROM dealings d WHERE d.serial = o.serial AND d.linetype = 'TRADEIN' AND d.completedate > s.completedate)
        AS traded_in
FROM leads o LEFT JOIN last_sales s ON s.serial = o.serial"""

LATEST_DEVICE_RELEASES = f"""
WITH {STATUS_RECORDS},
newest AS (
    SELECT * FROM records WHERE deviceid IS NOT NULL AND release_code IS NOT NULL
    QUALIFY bundleupdatedate = max(bundleupdatedate) OVER (PARTITION BY deviceid, release_code))
SELECT deviceid, max(COLUMNS(['platformtype', 'dealerid', 'bpnumber'])), max(recordcreateddate) AS recordcreateddate,
    market, firsttimeactivateddate, min(subscribedstatus) AS subscribedstatus, release_code,
    max(bundledid) AS bundledid, bundleupdatedate, max(bundleupdatedby) AS bundleupdatedby, licenserecordid,
    max(lastupgradefree) AS lastupgradefree, max(newest.serialnumber) AS serialnumber_orig, serial AS serialnumber
FROM newest GROUP BY ALL"""

UPDATE_EVENTS = f"""
WITH {RELEASE_UPDATES_CTE}
SELECT serial AS serialnumber, release_name, update_date, year(update_date)::INT AS update_year FROM updates"""

RELEASE_ADOPTION = f"""
WITH {STATUS_RECORDS},
adoptions AS (
    SELECT release_code, serial, date_trunc('month', min(update_date))::DATE AS adoption_month FROM records
    WHERE regexp_full_match(release_code, '[0-9][0-9][.][24]') AND serial IS NOT NULL
        AND year(update_date) - 2000 - try_cast(left(release_code, 2) AS INT) IN (0, 1)
    GROUP BY ALL)
SELECT release_code, adoption_month, count(*) AS new_devices,
    sum(count(*)) OVER (PARTITION BY release_code ORDER BY adoption_month)::BIGINT AS total_devices,
    total_devices / sum(count(*)) OVER (PARTITION BY release_code) AS share
FROM adoptions GROUP BY release_code, adoption_month"""

RELEASES_BEHIND = f"""
WITH {STATUS_RECORDS}, {CORRECTED_LEDGER},
regular AS (SELECT * FROM records WHERE regexp_full_match(release_code, '[0-9][0-9][.][24]')),
owned AS (
    SELECT partyid, base_model, serial AS serialnumber FROM corrected
    WHERE linetype = 'SALE' AND base_model IS NOT NULL AND partyid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY partyid ORDER BY completedate DESC, idx DESC) = 1),
installed AS (
    SELECT *, (SELECT max(release_code) FROM regular WHERE serial = o.serialnumber) AS latest_release FROM owned o)
SELECT *, CASE WHEN latest_release IS NOT NULL
    THEN (SELECT count(DISTINCT release_code) FROM regular
        WHERE release_code > latest_release)::INT END AS releases_behind
FROM installed"""

OWNERSHIP_PERIODS = f"""
WITH {CORRECTED_LEDGER}
SELECT idx, serial AS serialnumber, partyid, (count(*) FILTER (linetype = 'SALE') OVER history)::INT AS owner_number,
    completedate AS owned_from, lead(completedate) OVER history AS owned_to, lead(linetype) OVER history AS ended_by
FROM corrected WHERE base_model IS NOT NULL AND partyid IS NOT NULL AND serial IS NOT NULL
WINDOW history AS (PARTITION BY serial ORDER BY completedate, idx)
QUALIFY linetype = 'SALE'
"""

UPDATE_OWNERS = f"""
WITH {STATUS_RECORDS}
SELECT recordid, serial AS serialnumber, update_date,
    CASE WHEN serial IS NULL OR update_date IS NULL THEN 'unreadable' WHEN idx IS NULL THEN 'unsold'
        WHEN linetype = 'SALE' THEN 'owned' ELSE 'traded_in' END AS status,
    if(linetype = 'SALE', partyid, NULL) AS partyid,
    if(linetype = 'SALE', update_date - completedate::DATE, NULL)::INT AS days_owned
FROM records LEFT JOIN (FROM order_ledger WHERE base_model IS NOT NULL)
    ON serialnumber_adj = serial AND completedate::DATE <= update_date
QUALIFY row_number() OVER (PARTITION BY recordid ORDER BY completedate DESC, idx DESC) = 1"""

TRADE_IN_CHAINS = f"""
WITH RECURSIVE {SALES_CTE},
traded AS (
    SELECT *, (
        SELECT arg_max(t.serialnumber_adj, t.idx) FROM order_ledger t
        WHERE t.linetype = 'TRADEIN' AND t.base_model IS NOT NULL AND t.serialnumber_adj IS NOT NULL
            AND t.partyid = s.partyid AND t.completedate = s.completedate) AS traded_serial
    FROM sales s),
links AS (
    SELECT s.idx, p.idx AS previous_idx, coalesce(s.item_price, 0)::DECIMAL(28, 2) AS price
    FROM traded s LEFT JOIN sales p ON p.serialnumber_adj = traded_serial AND p.completedate < s.completedate
    QUALIFY row_number() OVER (PARTITION BY s.idx ORDER BY p.completedate DESC, p.idx DESC) = 1),
chains AS (
    SELECT idx, previous_idx, idx AS root_idx, 0 AS depth, price AS chain_value FROM links WHERE previous_idx IS NULL
    UNION ALL
    SELECT l.idx, l.previous_idx, root_idx, depth + 1, chain_value + price FROM links l JOIN chains c
        ON c.idx = l.previous_idx)
SELECT * FROM chains"""

NEAREST_SERIALS = f"""
WITH {STATUS_RECORDS},
typed AS (SELECT DISTINCT upper(replace(serialnumber, ' ', '')) AS typed_serial FROM order_lines),
nearest AS (
    SELECT typed_serial, serial, levenshtein(typed_serial, serial) AS edits
    FROM typed LEFT JOIN (SELECT DISTINCT serial FROM records) ON levenshtein(typed_serial, serial) <= 1
    WHERE regexp_full_match(typed_serial, '[A-Z0-9]{{11,13}}')
    QUALIFY rank() OVER (PARTITION BY typed_serial ORDER BY edits) = 1)
SELECT typed_serial, min(edits)::INT AS distance, count(serial) AS candidates,
    if(count(serial) = 1, min(serial), NULL) AS serialnumber_guess
FROM nearest GROUP BY typed_serial"""

PROPOSED_GUESSES = f"""
WITH {STATUS_RECORDS},
recorded AS (SELECT DISTINCT serialnumber_adj FROM order_ledger WHERE regexp_full_match(serialnumber_adj, '[A-Z0-9]+')),
corrections AS (
    SELECT serialnumber_adj, min(serial) AS serialnumber_guess
    FROM recorded JOIN (SELECT DISTINCT serial FROM records) ON levenshtein(serialnumber_adj, serial) <= 1
    GROUP BY serialnumber_adj HAVING count(*) = 1 AND serialnumber_guess <> serialnumber_adj)
SELECT idx, serialnumber_guess FROM order_ledger JOIN corrections USING (serialnumber_adj)"""
