"""Data quality reports and cross-layer reconciliation checks."""
