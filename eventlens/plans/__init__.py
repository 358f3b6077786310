"""Jobs: one function per report, each taking (spark, data_dir)."""
