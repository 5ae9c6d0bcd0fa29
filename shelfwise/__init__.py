"""shelfwise: circulation analytics and upkeep jobs for a lending library, on Spark.

The package is organised by what the code touches:

* ``sources``   – declared table schemas, reading, validating and writing tables.
* ``functions`` – reusable column expressions and skew-safe ranking helpers.
* ``operators`` – DataFrame-in, DataFrame-out reports and change operators.
* ``streaming`` – Structured Streaming versions of the change operators.
* ``plans``     – runnable jobs: read a table folder, run an operator, write results.
"""

__version__ = "0.1.0"
