"""DataFrame -> DataFrame operators: features, feature store, ingestion,
models and metrics."""
