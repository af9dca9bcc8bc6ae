"""DataFrame-to-DataFrame operators: records, aggregates and joins."""
