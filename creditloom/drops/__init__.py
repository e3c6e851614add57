"""Ingestion of CSV drops from branches: many small files, each with its own header and data-quality issues."""
