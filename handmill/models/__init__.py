"""The nine warehouse tables (staging, intermediate and mart), defined as DataFrame functions."""
