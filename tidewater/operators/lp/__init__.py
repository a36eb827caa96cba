"""Linear programs stored as tables of many small problems, validated, rewritten and solved as Spark jobs."""
