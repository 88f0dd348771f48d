"""DataFrame transformations. None write target tables, but some materialize intermediate results to scratch space."""
