"""DataFrame transformations parameterized by keys and fields."""
