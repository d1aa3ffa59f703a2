"""Data movement jobs: ingestion, extracts, bulk copies, loads, repair and publishing."""
