"""DuckDB reference queries for the feature jobs."""

from toolcast.plans.sql import (
    CORRECTED_LEDGER,
    LEADS,
    MONTHLY_TABLES,
    RELEASE_UPDATES_CTE,
    YEARLY_TABLES_CTE,
)

_LOYALTY = f"""{CORRECTED_LEDGER}, {LEADS},
shops AS (
    SELECT shoppartyid, count(DISTINCT serial) AS di_cnt, count(DISTINCT partyid) AS tech_cnt FROM corrected
    WHERE family = 'DI' AND major IN ('PF', 'SF') AND shoppartyid IS NOT NULL
        AND serial IN (SELECT serial FROM leads WHERE upgradedate >= DATE '2022-01-01')
        AND partyid IN (SELECT partyid FROM order_ledger WHERE year(completedate) = 2022 AND callday BETWEEN 1 AND 5)
    GROUP BY shoppartyid),
loyalty AS (
    SELECT s.*, count(*) FILTER ((peer.di_cnt, peer.shoppartyid) <= (s.di_cnt, s.shoppartyid)) AS rn,
        count(*) AS total_shops, (5 * rn >= 4 * total_shops)::INT AS loyalty
    FROM shops s JOIN shops peer USING (tech_cnt) GROUP BY s.shoppartyid, s.di_cnt, s.tech_cnt)"""

SHOP_LOYALTY = f"WITH {_LOYALTY} SELECT * FROM loyalty"

SNAPSHOT_LOYALTY = f"""
WITH {MONTHLY_TABLES}, {_LOYALTY}
SELECT partyid, date_predict, shoppartyid, coalesce(l.loyalty, 0) AS loyalty, rn IS NOT NULL AS ranked
FROM snapshots LEFT JOIN loyalty l USING (shoppartyid)"""

LOYALTY_AS_OF = f"""
WITH {MONTHLY_TABLES}, {CORRECTED_LEDGER}, {LEADS},
shops AS (
    SELECT date_predict, shoppartyid, count(DISTINCT serial) AS di_cnt, count(DISTINCT partyid) AS tech_cnt
    FROM corrected JOIN months ON completedate < date_predict
    WHERE family = 'DI' AND major IN ('PF', 'SF') AND shoppartyid IS NOT NULL
        AND serial IN (SELECT serial FROM leads JOIN opportunity_upgrades u USING (opportunityid)
            WHERE u.upgradedate < date_predict AND year(u.upgradedate) >= year(date_predict) - 1)
        AND partyid IN (SELECT partyid FROM order_ledger l
            WHERE year(l.completedate) = year(date_predict) - 1 AND callday BETWEEN 1 AND 5)
    GROUP BY ALL),
flags AS (
    SELECT *, (5 * row_number() OVER (peers ORDER BY di_cnt, shoppartyid) >= 4 * count(*) OVER peers)::INT AS loyalty
    FROM shops WINDOW peers AS (PARTITION BY date_predict, tech_cnt))
SELECT partyid, date_predict, shoppartyid, coalesce(COLUMNS('^(di_cnt|tech_cnt|loyalty)$'), 0)
FROM snapshots LEFT JOIN flags USING (date_predict, shoppartyid)"""

MONTHLY_SNAPSHOTS = f"""
WITH {MONTHLY_TABLES}
SELECT partyid, bpn, guid, shoppartyid, shopguid, date_predict, first_di_purchase, year_predict, idx, country,
    item_sku, item_price, base_model, completedate, gap_day, tier, di_purchased, label1, label2, label3
FROM snapshots"""

MONTHLY_SPEND_CELLS = f"""
WITH {MONTHLY_TABLES}
SELECT partyid, date_predict, idx, product_line, s.spend, (SELECT count(DISTINCT product_line) FROM spend)::INT AS width
FROM spend s WHERE s.spend <> 0"""

MONTHLY_TECHNICIAN_COUNTS = f"WITH {MONTHLY_TABLES} SELECT * FROM technicians"

_SERIAL_FEATURES_OF_POINTS = f"""{CORRECTED_LEDGER}, {RELEASE_UPDATES_CTE},
with_serials AS (
    SELECT p.partyid, date_predict, serial
    FROM points p LEFT JOIN (FROM corrected WHERE serial IS NOT NULL) c
        ON c.partyid = p.partyid AND c.completedate < date_predict
    QUALIFY row_number() OVER (PARTITION BY p.partyid, date_predict ORDER BY c.completedate, c.idx) = 1)
SELECT partyid, date_predict, s.serial AS serialnumber_fuzzy, nullif(count(DISTINCT release_name), 0) AS update_count,
    min(date_predict - update_date)::INT AS last_update_distance,
    max(date_predict - update_date)::INT AS update_frequency, (s.serial IS NOT NULL)::INT AS has_serial
FROM with_serials s LEFT JOIN updates u ON u.serial = s.serial AND update_date < date_predict
GROUP BY partyid, date_predict, s.serial"""

SERIAL_FEATURES = (
    f"WITH {MONTHLY_TABLES}, points AS (FROM snapshots), {_SERIAL_FEATURES_OF_POINTS}"
)

YEARLY_SERIAL_FEATURES = (
    f"WITH {YEARLY_TABLES_CTE}, points AS (FROM examples), {_SERIAL_FEATURES_OF_POINTS}"
)

MODEL_INPUTS = f"""
WITH {MONTHLY_TABLES},
families AS (
    SELECT idx, sum(s.spend) FILTER (family = 'TS') AS spend_ts, sum(s.spend) FILTER (family = 'PT') AS spend_pt,
        sum(s.spend) FILTER (family = 'HT') AS spend_ht, sum(s.spend) FILTER (family = 'ES') AS spend_es,
        sum(s.spend) FILTER (family = 'DI') AS spend_di
    FROM spend s GROUP BY idx)
SELECT partyid, date_predict, shoppartyid, tier, gap_day, coalesce(COLUMNS('^spend_'), 0)::DECIMAL(28, 2),
    coalesce(COLUMNS('^tech_'), 0), if(date_predict <= DATE '2022-06-01', label3, NULL) AS label3
FROM snapshots LEFT JOIN families USING (idx) LEFT JOIN shop_counts USING (shoppartyid, date_predict)"""

PURCHASE_SEQUENCE = f"""
WITH {YEARLY_TABLES_CTE}
SELECT p.idx, p.partyid, p.completedate, p.base_model, p.rn, opening.completedate AS first_di_purchase,
    before.base_model AS previous_model,
    date_diff('day', before.completedate, p.completedate)::INT AS days_since_previous,
    p.rn > 1 AND p.year >= 2014 AS is_upgrade
FROM purchases p
JOIN purchases opening ON opening.partyid = p.partyid AND opening.rn = 1
LEFT JOIN purchases before ON before.partyid = p.partyid AND before.rn = p.rn - 1"""

YEARLY_NEGATIVES = f"""
WITH {YEARLY_TABLES_CTE}
SELECT partyid, year_predict, make_date(year_predict, 1, 1) AS date_predict, rn, carried FROM negatives"""

YEARLY_EXAMPLES = f"""
WITH {YEARLY_TABLES_CTE}
SELECT * EXCLUDE (date_predict), row_number() OVER (ORDER BY year_predict, partyid) AS idx FROM examples"""

YEARLY_SPEND_CELLS = f"""
WITH {YEARLY_TABLES_CTE}
SELECT c.partyid, rn, label, year_predict,
    family || '_' || major || '_' || ((date_predict - completedate::DATE) // 90) AS product_line,
    sum(item_price)::DECIMAL(28, 2) AS spend
FROM candidates c JOIN order_ledger l ON l.partyid = c.partyid AND date_predict - completedate::DATE BETWEEN 1 AND 359
WHERE base_model IS NULL AND family IN ('TS', 'PT', 'HT', 'ES', 'DI') AND major IS NOT NULL
GROUP BY ALL HAVING sum(item_price) <> 0"""

YEARLY_TECHNICIAN_COUNTS = f"""
WITH {YEARLY_TABLES_CTE},
visitors AS (
    SELECT DISTINCT e.partyid, year_predict, rn, label, e.bpn, e.shopguid, l.partyid AS visitor,
        (date_predict - l.completedate::DATE) // 90 AS quarter_no
    FROM examples e JOIN order_ledger l
        ON l.bpn = e.bpn AND l.shopguid = e.shopguid AND date_predict - l.completedate::DATE BETWEEN 1 AND 359)
SELECT partyid, year_predict, rn, label, bpn, shopguid,
    count(*) FILTER (quarter_no = 0) AS tech_0, count(*) FILTER (quarter_no = 1) AS tech_1,
    count(*) FILTER (quarter_no = 2) AS tech_2, count(*) FILTER (quarter_no = 3) AS tech_3
FROM visitors GROUP BY ALL"""

SNAPSHOTS_WITH_NEXT_PURCHASE = f"""
WITH {MONTHLY_TABLES}
SELECT s.* EXCLUDE (idx), next_purchase FROM ({MONTHLY_SNAPSHOTS}) s JOIN outcomes USING (partyid, date_predict)"""

SPEND_OF_ALL_CUSTOMERS = f"""
WITH {MONTHLY_TABLES}
SELECT partyid, date_predict, family || '_' || major || '_' || ((date_predict - day) // 90) AS product_line,
    coalesce(sum(item_price), 0)::DECIMAL(28, 2) AS spend
FROM shop_rows JOIN months ON date_predict > day AND date_predict <= day + 359
WHERE base_model IS NULL AND family IN ('TS', 'PT', 'HT', 'ES', 'DI') AND major IS NOT NULL GROUP BY ALL"""

TECHNICIANS_OF_ALL_SHOPS = f"WITH {MONTHLY_TABLES} SELECT * FROM shop_counts"

DATED_YEARLY_EXAMPLES = f"WITH {YEARLY_TABLES_CTE} SELECT * FROM examples"
