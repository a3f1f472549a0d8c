"""flightlake: flight-recorder data engineering on Spark.

Loads aircraft-type lists, flight/engine record feeds, legacy flight and
frame files and very wide recorder time series; gives recorder channels
readable names; joins each flight to its engine configuration to produce
per-engine fan-speed (N1) time series; and analyses the results.  Every job
is a DataFrame/SQL plan so that it scales with the cluster.
"""

__all__ = ["layouts", "session"]
