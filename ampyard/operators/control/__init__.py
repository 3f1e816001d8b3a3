"""The charging controller.

* ``state``: the state tables carried between ticks.
* ``planning``: sequential slot reservation (``turns``), using ``blocks`` or ``districts`` for very large fleets.
* ``allocation``: assignment of chargers to cars in priority order.
* ``tick``: one round of planning and allocation, and the resulting state.
* ``replay``: replay of logged messages over multiple ticks.
* ``booking`` and ``tick_loop``: the order-dependent steps of the above, which run within a single task.
"""
