"""Composable DataFrame transformations.

Operators pass input columns through and share a few column names: `features` holds a point in its
original units, `scaled` the same point scaled to [0, 1], `cluster_id` its cluster, and `score` its
distance score. An added column replaces any existing column of the same name. All distances are
squared Euclidean in the scaled space.
"""
