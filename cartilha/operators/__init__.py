"""DataFrame transformations that are independent of where tables are stored.

Multi-pass operators first materialize their input in scratch space, so they run jobs eagerly.
"""
