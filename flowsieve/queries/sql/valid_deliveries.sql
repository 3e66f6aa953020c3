-- Each valid delivery once, with its packet size and its cell.
WITH flows AS (SELECT DISTINCT * FROM flow_feed)
SELECT * FROM {{placed_flows}}
