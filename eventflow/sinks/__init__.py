"""Writers: analytics tables, retry-safe replaces, the cell log and the JSONL archive."""
