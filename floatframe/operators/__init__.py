"""DataFrame-in, DataFrame-out transformations, independent of paths and files."""
