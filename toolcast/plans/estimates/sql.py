"""DuckDB queries that compute the exact values the sketches approximate."""

from toolcast.plans.sql import MONTHLY_TABLES, DEVICE_TRANSITIONS_CTE, STATUS_RECORDS

EXACT_SHOP_TECHNICIANS = f"""
WITH {MONTHLY_TABLES}
SELECT shoppartyid, date_predict, count(*) AS row_count, count(DISTINCT partyid) AS technicians
FROM shop_rows JOIN months ON day < date_predict AND day >= date_predict - INTERVAL 12 MONTH GROUP BY ALL"""

EXACT_RELEASE_REACH = f"""
WITH {STATUS_RECORDS}
SELECT ['both', 'release', 'market', 'all'][grouping(release_code, market) + 1] AS grouped_by, release_code, market,
    count(*) AS record_count, count(DISTINCT upper(deviceid)) AS devices
FROM records WHERE deviceid IS NOT NULL AND release_code IS NOT NULL
GROUP BY CUBE (release_code, market) HAVING count(*) > 0"""

SORTED_UPGRADE_GAPS = f"""
WITH {DEVICE_TRANSITIONS_CTE}
SELECT base_model, list_sort(list(next_day - day)) AS gaps FROM moves WHERE next_day IS NOT NULL GROUP BY base_model"""

TYPED_SERIAL_COUNTS = """
SELECT upper(replace(serialnumber, ' ', '')) AS serial_text, count(*) AS row_count
FROM order_lines WHERE serialnumber IS NOT NULL GROUP BY ALL"""

LOGGED_SERIALS = f"""
WITH {STATUS_RECORDS}
SELECT serial, count(*) AS record_count, EXISTS (FROM order_ledger WHERE serialnumber_adj = serial) AS sold
FROM records WHERE serial IS NOT NULL GROUP BY serial"""
