"""Readers for buckets of Parquet tables, logs of line-protocol writes and live stores."""
