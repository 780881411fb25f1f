"""Sales-incentive analytics for a chain of fuel stations, on Apache Spark.

A job is a function ``job(spark, source, ...) -> DataFrame``. ``source`` is the directory containing
the point-of-sale tables, or a :class:`SalesTables` for tables stored elsewhere.
"""

from forecourt.rules import Codes, Goals, Netting
from forecourt.sources.tables import SalesTables

__all__ = ["Codes", "Goals", "Netting", "SalesTables"]
