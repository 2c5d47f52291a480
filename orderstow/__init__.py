"""Order analytics and storage-format comparison on Spark.

``sources`` read and write orders, ``operators`` are DataFrame transformations, ``plans`` and ``streaming``
are the batch and streaming jobs that write results, and ``queries`` run all of these on a directory of tables.
"""

__version__ = "0.1.0"
