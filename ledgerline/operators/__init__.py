"""DataFrame operators of the sales warehouse."""
