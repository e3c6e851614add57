"""Data sources and storage: raw CSV exports, input tables and data lake stores."""
