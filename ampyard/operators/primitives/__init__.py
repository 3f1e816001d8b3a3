"""Skew-tolerant primitives that stay parallel when one fleet, car or station has a large share of the rows.

* ``keyed``: latest rows, top-N rows, running totals and row numbering per key.
* ``spatial``: grid-based nearest-station and radius searches.
* ``folds``: ordered, stateful folds, for steps where each row depends on the previous row's result.
"""
