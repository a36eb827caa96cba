"""DataFrame operators: message decoding, zone aggregates, reports, allocation and LP jobs."""
