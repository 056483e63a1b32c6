"""Warehouse data quality: the validation suite, audits and migration acceptance checks."""
