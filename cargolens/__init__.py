"""cargolens: order, shipment and stock analytics on Apache Spark.

The library cleans raw order lines, builds operational tables and a star schema
from them, and answers analytical questions as lazy DataFrame plans. Every
operator takes and returns DataFrames; the ``plans`` modules bind operators to
input folders so a job can be run as ``job(spark, source_dir)``.
"""

__version__ = "0.1.0"
