WITH flows AS {{timely_deliveries}}
SELECT * FROM {{window_aggregates}}
