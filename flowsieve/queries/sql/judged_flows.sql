-- The valid flows with their walks down the saved forest, and the cut-off.
WITH points AS {{placed_flows}}
SELECT *, quantile_cont(raw_score, 0.05) OVER () AS score_offset FROM {{forest_walks}}
