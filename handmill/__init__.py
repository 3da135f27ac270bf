"""Handmill turns the event logs of poker clients into hands, tables and statistics on Spark."""

__version__ = "0.1.0"
