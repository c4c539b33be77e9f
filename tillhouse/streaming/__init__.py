"""Streaming jobs that update the medallion layers as files arrive, exactly once across restarts.

Sales can arrive weeks late and their duplicates later still. None may be dropped or counted twice,
so these streams use no watermarks. State is kept in RocksDB on the executors' disks and holds only
keys and running totals.
"""
