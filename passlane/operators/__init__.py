"""DataFrame -> DataFrame operators: passes, keys, upserts, matches, graph, ranking, reports."""
