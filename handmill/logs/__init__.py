"""Event log reports: ordering, data loss, delivery latency and data omitted by staging."""
