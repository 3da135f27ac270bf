"""Storage for results: Parquet tables in warehouse layers, and shared scratch space."""
