"""fleetlog: fleet-wide log-collection management on Spark.

The library turns exported fleet state (cloud inventory snapshots, key
listings, login probes, file listings, deployed forwarder configs, hosted
log-catalog dumps, label dumps and change requests) into selection results,
sync plans, next catalog snapshots, rendered configs and routed, framed and
labelled log lines.  Every operator is a function from DataFrames to
DataFrames built from Spark's own expressions, so Catalyst plans the work and
it scales with the cluster.
"""

__version__ = "0.1.0"
