"""Hourly interest payouts on token balances, computed and audited with Spark.

``sources`` reads and writes tables, ``functions`` provides column expressions, ``operators`` provides
DataFrame transformations, and ``plans`` and ``streaming`` assemble them into runnable jobs.
"""

from tallyhour.periods import Period
from tallyhour.sources.inputs import Inputs
from tallyhour.sources.schemas import InputError
from tallyhour.sources.scratch import scratch_scope
from tallyhour.sources.store import Store
from tallyhour.terms import Terms

__all__ = ["InputError", "Inputs", "Period", "Store", "Terms", "scratch_scope"]
