"""Data quality tests and audits for delivered files, source tables, the fact table and marts."""
