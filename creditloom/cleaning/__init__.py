"""Cleaning rules that convert Bronze strings to typed Silver rows, and audits of their impact."""
