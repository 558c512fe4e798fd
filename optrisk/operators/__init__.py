"""DataFrame operators of the risk library, grouped by stage."""
