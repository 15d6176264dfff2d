"""Maintenance of stored data: edits to staged rows and legacy database migration."""
