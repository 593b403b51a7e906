"""DataFrame -> DataFrame operators of the trade-flow model."""
