"""Data ingestion: parsing, repairing, denoising, filtering and exporting."""
