"""Input readers and writers: Parquet tables, the campaign CSV feed, generated workloads."""
