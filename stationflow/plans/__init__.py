"""Jobs: multi-step runs that read, compute and write (feature refresh,
keyed upserts, training and publishing, forecasting, file hand-offs)."""
