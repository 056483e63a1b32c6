"""Standard reports, report publishing, and gold tables for dashboards."""
