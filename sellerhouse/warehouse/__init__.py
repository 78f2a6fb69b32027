"""The published warehouse: nine typed catalog tables, optimized for joins and range scans."""
