"""DataFrame transformations, independent of where the inputs are stored."""
