"""Medallion ELT: Bronze stores raw data, Silver cleans it and Gold aggregates it for BI."""
