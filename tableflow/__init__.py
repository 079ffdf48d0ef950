"""tableflow: batch ingestion and reporting on Spark.

Loads CSV and text files into tables against declared schemas, turns delimited lines into
records or JSON, compares per-user yearly score averages across question and answer posts,
stores SQL results as tables, and sends data onward as CSV exports, topic messages or
delivered files. Every operator is a DataFrame function that runs on Spark.

The few helpers that run in Python on executors (gzip checks, the topic writer, file
delivery) are pickled by value with each task, so executors need PySpark, pandas and
pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle as _cloudpickle

_cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
