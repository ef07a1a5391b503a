"""DataFrame-to-DataFrame operators: feeds, quality gates, merges, star schema, tables, form
and prediction."""
