"""Monitoring analytics for fleets of dataflow servers, built on Spark DataFrames.

Telemetry (REST snapshots, bulletins, server logs, the collector's own log) is
read from an event store, parsed into typed tables and turned into the
operational reports a fleet operator needs: which nodes are up, how full their
repositories are, where errors are rising, how component metrics move.

Every report is a plain function that takes DataFrames and parameters and
returns a DataFrame; nothing is collected to the driver.
"""

__version__ = "0.1.0"
