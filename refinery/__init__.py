"""refinery: layered refinement and data-quality analytics for listing feeds on Apache Spark.

Raw listing records (paged REST responses or landed JSON Lines) are refined
landing -> bronze -> silver -> gold, and every layer is measured with
declarative quality rules that run as distributed aggregates. All operators
are plain ``DataFrame -> DataFrame`` functions; the ``plans`` package chains
them into jobs that read and write tables.
"""

__version__ = "0.1.0"
