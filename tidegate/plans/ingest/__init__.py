"""Plans that ingest topics into time-partitioned and keyed tables."""
