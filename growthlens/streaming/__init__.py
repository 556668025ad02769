"""Incremental table updates from streams and periodic loads.

Late data is never dropped: results are independent of batch boundaries and arrival order. That
rules out watermarks, so job state can't expire. State that grows with the data is kept in
partitioned Parquet tables rather than in the executors' state stores, and each batch writes only
the rows it changes.
"""
