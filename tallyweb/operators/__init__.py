"""DataFrame-to-DataFrame operators: relational helpers, statistics and graph measures."""
