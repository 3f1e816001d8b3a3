"""DataFrame transformations.

``primitives`` contains the building blocks that handle key skew, and ``control`` contains the charging
controller. Each remaining module covers one subject area. Arguments are named after the tables whose
columns they expect.
"""
