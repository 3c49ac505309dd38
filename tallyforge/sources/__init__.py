"""Sources: landed tables, JSON lines, paginated API pages and JDBC."""
