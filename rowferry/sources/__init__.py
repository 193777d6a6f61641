"""Data sources: databases, file-based tables, live tables and previous exports."""
