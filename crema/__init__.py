"""crema: member profiling, audience selection and growth reporting on Spark.

The package is organised by what a module holds:

* ``crema.sources``    typed readers and writers for the shop's tables and outputs
* ``crema.functions``  Column-level building blocks (tag predicates, date styles)
* ``crema.operators``  DataFrame -> DataFrame operators (profiles, audiences, reports)
* ``crema.plans``      named end-to-end jobs taking ``(spark, source_dir)``
* ``crema.streaming``  Structured Streaming jobs over the same tables
"""

__version__ = "0.1.0"
