"""DataFrame transformations from raw grids to silver rows."""
