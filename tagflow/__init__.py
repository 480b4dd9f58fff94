"""tagflow: RFID linen inventory jobs on Spark.

Scans from handheld forms, fixed gate readers and picking sessions become tag logs, a
ledger of applied rows, a skip log of rejected rows, the current state of every tag and
per-warehouse stock balances. Every job is a DataFrame or Structured Streaming plan.
"""

__version__ = "0.1.0"
