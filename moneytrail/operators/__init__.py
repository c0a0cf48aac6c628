"""DataFrame operators: alerts, scoring, reports, graph analytics, SAR drafts, lookups."""
