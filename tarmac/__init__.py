"""tarmac: a PySpark lakehouse library for flight, booking, member and claim-document data.

The library exports tables to a partitioned CSV lake, reads the lake back through typed
external tables whose path keys prune whole folders, curates landed JSON and CSV lines
through raw, conformed and modeled layers, publishes live views next to stored aggregates
that refresh on request, and turns staged claim PDFs into text that joins with bookings.

Everything is expressed with DataFrames, Spark SQL and Structured Streaming, so the same
code runs on a laptop session and on a cluster reading the lake from shared storage.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
