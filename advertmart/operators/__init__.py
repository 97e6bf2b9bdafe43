"""DataFrame transformations. They write no output other than scratch tables."""
