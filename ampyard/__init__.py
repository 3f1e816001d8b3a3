"""Charging control, pricing and analytics for electric vehicle fleets, built on PySpark.

* ``functions``: business rules as column expressions.
* ``sources``: table schemas, message formats and output directories.
* ``operators``: DataFrame transformations.
* ``plans``: batch jobs that read a directory of tables.
* ``streaming``: Structured Streaming jobs that consume the message logs.
"""

__version__ = "0.1.0"
