"""Table operators: cleaning and tagging, keep-last and numbering, areas and range joins, captures, traffic, flights."""
