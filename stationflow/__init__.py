"""Weather-station observation processing on Apache Spark.

The package turns raw broker records, poll and search recordings, archive
files and the station catalog into clean observation tables and reports.
Every transform is a DataFrame-to-DataFrame function that works on batch and
streaming input alike; the ``plans`` package wires them to named jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
