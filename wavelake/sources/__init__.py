"""Readers: raw deliveries, lookup sheets, partitioned datasets and re-issued index files."""
