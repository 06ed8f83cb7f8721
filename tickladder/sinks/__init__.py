"""Output sinks: partitioned tables and the loader's per-label targets."""
