"""drivewatch: disk-health (S.M.A.R.T.) telemetry analytics on Spark.

Readings from a fleet of storage drives, grouped in vaults, are loaded from
CSV, Parquet or a message topic, profiled and cleaned, and summarised by three
windowed queries:

* vault temperature statistics (count, mean, sample deviation),
* a leaderboard of the vaults with the most failed-disk readings,
* min, estimated quartiles and max of power-on hours.

Every query is a ``DataFrame -> DataFrame`` function that works on batch and
streaming input alike; ``drivewatch.jobs`` wires them to tables on disk.
"""

__version__ = "0.1.0"
