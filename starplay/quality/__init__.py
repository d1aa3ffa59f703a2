"""Data quality tests and audits for every layer, from fetched documents to the star schema."""
