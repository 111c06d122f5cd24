"""Hospital billing analytics on Spark.

Reports over patient registrations, billed order lines and payment receipts,
plus the jobs that load, snapshot, restore and export the billing tables.
Every report is a pure function from DataFrames and parameters to a lazy
DataFrame; the jobs in :mod:`wardledger.plans` and :mod:`wardledger.streaming`
do the reading and writing.
"""

__version__ = "0.1.0"
