"""Fleet operators: selection, file matching, lookups, rendering and merges."""
