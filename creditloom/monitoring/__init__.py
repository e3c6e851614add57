"""Production model monitoring: classification performance, score drift and feature drift."""
