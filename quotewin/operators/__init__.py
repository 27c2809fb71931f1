"""DataFrame-to-DataFrame operators: windows, ranking, indicators and bar hygiene."""
