"""Jobs: each takes (spark, data_dir) and returns the DataFrame it computes.

``data_dir`` holds the Parquet tables demand_train, demand_test,
submission_template, submissions and observation_feed.  Jobs beside a
``*_SQL`` constant have an independent DuckDB statement of their result over
the same tables, used as a test oracle.
"""
