"""Event ingestion: schemas, the landing directory, and loading JSON into the source table."""
