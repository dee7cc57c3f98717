"""storewise: retail order, inventory and data-quality analytics on Spark.

Every operator is a lazy ``DataFrame -> DataFrame`` transformation built from
Spark's built-in functions, so Catalyst plans, prunes and pushes down the work
and the same code runs on a laptop or on a large cluster.
"""

__version__ = "0.1.0"
