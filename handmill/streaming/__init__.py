"""Tables maintained incrementally with Structured Streaming.

Uploads can arrive weeks late and must still be processed, so no watermarks are used to drop rows.
State keyed by time is stored in Parquet, where each batch reads only the affected days. State
keyed by hand or player is kept in Spark's disk-backed state store, where each batch reads only
its own keys.
"""
