WITH flows AS {{stream_upsert_flows}}
SELECT * FROM {{window_aggregates}}
