"""Spark pipeline that builds a ledger and daily merchant metrics from a payments database's CDC feed.

broker messages -> raw log (bronze) -> ledger (silver) -> daily summary (gold)
                                    -> quarantine
"""

__version__ = "0.1.0"
