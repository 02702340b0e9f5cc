"""Reusable DataFrame operators: validation, row-order lookups, listing cleaning, sketches, graphs."""
