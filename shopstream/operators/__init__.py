"""DataFrame -> DataFrame jobs over the order feed."""
