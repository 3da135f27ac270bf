"""Multi-table workflows: full builds, resumed builds, late-data repairs and ad hoc queries."""
