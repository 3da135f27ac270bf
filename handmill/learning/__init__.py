"""Player modeling: playing styles, similarity search, prediction and anomaly detection."""
