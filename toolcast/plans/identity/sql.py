"""DuckDB reference queries for the identity jobs."""

PARTY_CLUSTERS = """
WITH RECURSIVE links AS (SELECT DISTINCT * FROM party_links WHERE partyid IS NOT NULL),
shared AS (
    SELECT DISTINCT a.partyid AS one, b.partyid AS other FROM links a JOIN links b USING (clientkey, clientguid)),
reach AS (
    SELECT one, other FROM shared
    UNION
    SELECT r.one, s.other FROM reach r JOIN shared s ON s.one = r.other),
members AS (SELECT one AS partyid, min(other) AS cluster_id FROM reach GROUP BY one),
sizes AS (
    SELECT cluster_id, count(DISTINCT partyid) AS cluster_parties,
        count(DISTINCT (clientkey, clientguid)) AS cluster_accounts
    FROM members JOIN links USING (partyid) GROUP BY cluster_id)
SELECT * FROM members JOIN sizes USING (cluster_id)"""

SHOP_ROOTS = """
WITH RECURSIVE pointers AS (SELECT DISTINCT client_key, clientguid, shopref FROM accounts),
walks AS (
    SELECT client_key, clientguid, [clientguid] AS path, shopref FROM pointers
    UNION ALL
    SELECT w.client_key, w.clientguid, list_append(path, p.clientguid), p.shopref
    FROM walks w JOIN pointers p ON p.client_key = w.client_key AND p.clientguid = w.shopref
    WHERE NOT list_contains(path, p.clientguid))
SELECT client_key, clientguid,
    CASE WHEN shopref IS NULL OR shopref = path[-1] THEN 'rooted' WHEN list_contains(path, shopref) THEN 'loop'
        ELSE 'dangling' END AS status,
    if(status = 'loop', NULL, path[-1]) AS root_guid, if(status = 'loop', NULL, len(path) - 1)::INT AS depth
FROM walks QUALIFY len(path) = max(len(path)) OVER (PARTITION BY client_key, clientguid)"""
