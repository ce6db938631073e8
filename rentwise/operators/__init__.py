"""DataFrame -> DataFrame operators of the listings, model and geo jobs."""
