"""Retail price survey analytics on Spark.

Raw daily and legacy CSV feeds become a typed quote history (silver), which is
published as a star schema of current prices, recent prices, products and stores
(gold). Every step is a DataFrame transformation that Spark plans and distributes.
"""

from pricelake.settings import DEFAULT_SETTINGS, Settings

__all__ = ["DEFAULT_SETTINGS", "Settings"]
