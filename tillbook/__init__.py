"""Order-event analytics on Spark: a replay-safe ledger, revisable minute metrics and spike alerts."""

__version__ = "0.1.0"
