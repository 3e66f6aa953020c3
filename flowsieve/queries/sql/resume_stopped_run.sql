WITH flows AS MATERIALIZED {{ingest_flows}}
SELECT * FROM {{build_processed_traffic}}
