"""DuckDB reference queries for the examples and ground truth used to evaluate the models."""

from toolcast.plans.sql import MONTHLY_TABLES, SALES_CTE, YEARLY_TABLES_CTE

SNAPSHOT_OUTCOMES = f"""
WITH {MONTHLY_TABLES}
SELECT partyid, date_predict, label1, label2, label3, least(next_purchase - date_predict, 365)::INT AS days_to_next
FROM snapshots"""

YEARLY_OUTCOMES = (
    f"WITH {YEARLY_TABLES_CTE} SELECT partyid, year_predict, label FROM winners"
)

REPEAT_PURCHASE_TIERS = f"""
WITH {SALES_CTE},
daily AS (
    SELECT * FROM sales WHERE tier IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY partyid, day ORDER BY completedate DESC, idx DESC) = 1)
SELECT idx, partyid, tier, year(day) AS order_year FROM daily QUALIFY day > min(day) OVER (PARTITION BY partyid)"""

FAMILY_SHARES = """
SELECT partyid,
    sum(if(family = 'TS', item_price, 0)) / sum(item_price) AS share_ts,
    sum(if(family = 'PT', item_price, 0)) / sum(item_price) AS share_pt,
    sum(if(family = 'HT', item_price, 0)) / sum(item_price) AS share_ht,
    sum(if(family = 'ES', item_price, 0)) / sum(item_price) AS share_es,
    sum(if(family = 'DI', item_price, 0)) / sum(item_price) AS share_di
FROM order_ledger
WHERE partyid IS NOT NULL AND base_model IS NULL AND item_price > 0 AND family IN ('TS', 'PT', 'HT', 'ES', 'DI')
GROUP BY partyid"""
