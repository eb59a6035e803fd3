"""Ranking of detected items over large tables of camera detection events.

The package is organised the way a Spark job is: ``sources`` read and write
tables, ``functions`` hold reusable column expressions, ``operators`` are
DataFrame-to-DataFrame building blocks, ``plans`` compose them into the
queries and jobs a data team runs, and ``streaming`` keeps results current
as feed batches land.  Everything runs as DataFrame plans that Catalyst
optimizes; no rows pass through the Spark driver.
"""

__version__ = "0.1.0"
