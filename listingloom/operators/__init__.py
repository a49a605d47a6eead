"""DataFrame transformations that turn captures into listings, and the skew-safe utilities they use."""
