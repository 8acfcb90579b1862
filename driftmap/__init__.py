"""Schema catalogs, load orders and drift reports for a fleet of databases, built on Spark.

``functions`` provides column expressions, ``operators`` provides DataFrame transformations,
``sources`` handles I/O, ``plans`` composes them into end-to-end jobs over a data directory, and
``streaming`` updates results incrementally as files arrive.
"""

__version__ = "0.1.0"
