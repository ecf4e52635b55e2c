"""Operators that prepare text corpora for model training: dedup, filters, scans, packing, sharding and chat repair."""
