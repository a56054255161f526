"""Data quality: missing-value profiling, anomaly detection and imputation."""
