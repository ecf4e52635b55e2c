"""Sources: landed tables, tab-separated reference files, snapshot files and payloads, and the remote fetch."""
