"""Analyses beyond the standard reports: branch trends, invoices and product lines."""
