"""rarewatch: rare-threat detection on blockchain address records with PySpark.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame
operators), ``sources`` (tables and files), ``streaming`` (topic sources,
exactly-once sinks, live jobs) and ``plans`` (whole jobs).
"""
