"""Column-level functions: scoring formulas, exact rounding, JSON typing and time parsing."""
