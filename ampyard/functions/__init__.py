"""The business rules, as column expressions.

Rules typed with ``Value`` also accept numpy arrays, so that the order-dependent folds inside tasks
apply the very same definitions as the DataFrame operators.
"""
