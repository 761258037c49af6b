"""Column-level building blocks: keys, labels, audit columns, time zones and periods."""
