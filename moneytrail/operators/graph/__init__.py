"""Money-flow graph analytics: edges, degrees, PageRank, betweenness, communities, roles."""
