"""Domain-independent Spark utilities: skew-aware joins, distributed ordering and scratch storage."""
