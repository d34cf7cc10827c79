"""DataFrame-to-DataFrame transformations for the warehouse.

None modifies a stored table. Most are lazy; a few eagerly run a small job or materialize a reused result to scratch.
"""
