"""Declarative data quality tests for every table, persisted reports and key integrity audits."""
