"""Plans that compose the operators: named queries over a folder of tables
and the batch jobs (log to Parquet, daily reports, reloads and backfills)."""
