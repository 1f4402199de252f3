"""DataFrame transformations for each stage of the request lifecycle."""
