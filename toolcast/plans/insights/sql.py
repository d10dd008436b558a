"""DuckDB reference queries that define the expected output of each report."""

from toolcast.plans.sql import MONTHLY_TABLES, DEVICE_TRANSITIONS_CTE, SALES_CTE

MODEL_TRANSITIONS = f"""
WITH {DEVICE_TRANSITIONS_CTE}
SELECT base_model AS from_model, next_model AS to_model, count(*) AS moves, count(DISTINCT partyid) AS parties,
    count(*) / sum(count(*)) OVER (PARTITION BY base_model) AS share,
    avg(next_day - day) AS mean_days, median(next_day - day) AS median_days
FROM moves WHERE next_model IS NOT NULL GROUP BY base_model, next_model"""

SURVIVAL_CURVE = f"""
WITH {DEVICE_TRANSITIONS_CTE},
waits AS (
    SELECT base_model, coalesce(next_day < DATE '2023-06-15', false) AS upgraded,
        ((least(next_day, DATE '2023-06-15') - day) // 90)::INT AS quarter_no
    FROM moves WHERE day < DATE '2023-06-15'),
quarters AS (
    SELECT base_model, quarter_no,
        (SELECT count(*) FROM waits o WHERE o.base_model = w.base_model AND o.quarter_no >= w.quarter_no) AS at_risk,
        count(*) FILTER (upgraded) AS upgrades, count(*) FILTER (NOT upgraded) AS censored
    FROM waits w GROUP BY base_model, quarter_no)
SELECT *, product(1 - upgrades / at_risk) OVER (PARTITION BY base_model ORDER BY quarter_no) AS survival
FROM quarters"""

RATES_BY_DEVICE_AGE = f"""
WITH {MONTHLY_TABLES}
SELECT country, tier, gap_day // 365 AS age_years, count(*) AS snapshots, count(DISTINCT partyid) AS parties,
    avg(label1) AS rate1, avg(label2) AS rate2, avg(label3) AS rate3
FROM snapshots WHERE date_predict <= DATE '2022-06-01' GROUP BY ALL"""

REPLACEMENT_RULE_SCORES = f"""
WITH {MONTHLY_TABLES},
active AS (
    SELECT year_predict, label3 = 1 AS bought, gap_day >= 730 AS flagged,
        rank() OVER (PARTITION BY year_predict ORDER BY gap_day)
            + (count(*) OVER (PARTITION BY year_predict, gap_day) - 1) / 2 AS mid_rank
    FROM snapshots s WHERE date_predict <= DATE '2022-06-01'
        AND EXISTS (FROM shop_rows r WHERE r.partyid = s.partyid AND date_predict - day BETWEEN 1 AND 359))
SELECT year_predict, count(*) FILTER (bought AND flagged) AS tp, count(*) FILTER (NOT bought AND flagged) AS fp,
    count(*) FILTER (bought AND NOT flagged) AS fn, count(*) FILTER (NOT bought AND NOT flagged) AS tn,
    (tp + tn) / count(*) AS accuracy, tp / nullif(tp + fp, 0) AS precision_score, tp / nullif(tp + fn, 0) AS recall,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1, (recall + tn / nullif(tn + fp, 0)) / 2 AS balanced_accuracy,
    (sum(mid_rank) FILTER (bought) - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (tn + fp), 0) AS auc
FROM active GROUP BY year_predict"""

SHOP_SPELLS = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY partyid ORDER BY completedate, idx) AS step,
        row_number() OVER (PARTITION BY partyid, shoppartyid ORDER BY completedate, idx) AS step_at_shop
    FROM order_ledger WHERE partyid IS NOT NULL AND shoppartyid IS NOT NULL)
SELECT partyid, (row_number() OVER career)::INT AS spell_number, shoppartyid, min(completedate) AS first_order,
    max(completedate) AS last_order, count(*) AS row_count, count(base_model) AS device_rows,
    lead(shoppartyid) OVER career AS next_shoppartyid
FROM numbered GROUP BY partyid, shoppartyid, step - step_at_shop
WINDOW career AS (PARTITION BY partyid ORDER BY min(step))"""

PEER_PURCHASES = f"""
WITH {SALES_CTE}
SELECT s.idx, s.partyid, s.shoppartyid, count(p.idx) AS peer_sales, count(DISTINCT p.partyid) AS peer_buyers,
    count(*) FILTER (p.base_model = s.base_model) AS same_model_sales, min(s.day - p.day)::INT AS days_since_peer
FROM sales s LEFT JOIN sales p
    ON p.shoppartyid = s.shoppartyid AND p.partyid <> s.partyid AND p.day < s.day AND p.day >= s.day - 89
WHERE s.shoppartyid IS NOT NULL GROUP BY ALL"""

SALES_ROLLUP = """
SELECT (3 - grouping(order_year) - grouping(country) - grouping(bpn))::INT AS group_level, order_year, country, bpn,
    coalesce(sum(item_price) FILTER (linetype = 'SALE'), 0)::DECIMAL(28, 2) AS sale_value,
    coalesce(sum(item_price) FILTER (linetype = 'TRADEIN'), 0)::DECIMAL(28, 2) AS trade_in_value,
    count(base_model) FILTER (linetype = 'SALE') AS devices_sold, count(DISTINCT partyid) AS buyers
FROM (SELECT *, year(completedate)::INT AS order_year FROM order_ledger)
GROUP BY ROLLUP (order_year, country, bpn) HAVING count(*) > 0"""

CALL_LIST = """
WITH past AS (
    SELECT *, (DATE '2023-06-15' - completedate::DATE)::INT AS gap_day,
        row_number() OVER (PARTITION BY partyid ORDER BY completedate DESC, idx DESC) AS recency
    FROM order_ledger WHERE completedate < DATE '2023-06-15'),
last_sales AS (
    SELECT * FROM past WHERE linetype = 'SALE' AND base_model IS NOT NULL
    QUALIFY recency = min(recency) OVER (PARTITION BY partyid))
SELECT p.bpn, p.callday,
    (row_number() OVER (PARTITION BY p.bpn, p.callday ORDER BY s.gap_day DESC, partyid))::INT AS list_rank,
    partyid, s.base_model, s.gap_day
FROM past p JOIN last_sales s USING (partyid)
WHERE p.recency = 1 AND p.callday BETWEEN 1 AND 5 AND p.gap_day <= 359 QUALIFY list_rank <= 5"""

INSTALLED_BASE = f"""
WITH RECURSIVE {SALES_CTE},
held AS (
    SELECT y, partyid, base_model, bpn FROM sales JOIN range(2013, 2024) t(y) ON day < make_date(y, 6, 1)
    QUALIFY row_number() OVER (PARTITION BY y, partyid ORDER BY completedate DESC, idx DESC) = 1),
rates AS (
    SELECT a.base_model, b.base_model AS next_model, count(*) / sum(count(*)) OVER (PARTITION BY a.base_model) AS rate
    FROM held a JOIN held b ON b.partyid = a.partyid AND b.y = a.y + 1 GROUP BY a.base_model, b.base_model),
projection AS (
    SELECT bpn, 0 AS years_ahead, base_model, count(*)::DOUBLE AS expected_owners FROM held WHERE y = 2023 GROUP BY ALL
    UNION ALL
    SELECT bpn, years_ahead + 1, coalesce(next_model, base_model), sum(expected_owners * coalesce(rate, 1))
    FROM projection LEFT JOIN rates USING (base_model) WHERE years_ahead < 5 GROUP BY ALL)
SELECT * FROM projection"""
