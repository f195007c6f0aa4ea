"""Event enrichment with current and point-in-time lookups, and audits of the lookup tables."""
