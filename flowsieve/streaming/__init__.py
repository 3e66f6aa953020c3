"""Structured Streaming jobs for the collector feed and incoming CSV files.

Each job returns a `DataStreamWriter`; start it with any trigger, or pass it to
`runner.run_available_now`. Deliveries can be resent or arrive days late and must still be counted
exactly once. A watermark would drop late data, and state would grow unbounded without one, so jobs
keep their state in warehouse tables. Each micro-batch reads only the periods it affects.
"""
