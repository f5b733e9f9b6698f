"""Training run tracking and the model registry, both backed by Parquet tables."""
