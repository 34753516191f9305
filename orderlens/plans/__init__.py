"""End-to-end jobs that write their outputs: the dirty-export chain, the fact and
BI mart refresh, month partitions, incremental upserts and feed validation."""
