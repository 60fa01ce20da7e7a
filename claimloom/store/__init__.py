"""Feature and lineage storage: writes, lookups, reports and audits."""
