"""claimscope: Spark jobs that find unusual billing in health-insurance claims.

The package turns raw, all-text claim, beneficiary and provider feeds into typed
tables, a claim fact, rolling provider activity, peer-group z-scores, rule flags
and two published feature tables, plus the profiling and collinearity
diagnostics that go with them. Every job is a function from DataFrames to a
DataFrame; nothing runs on the driver beyond tiny scalars.
"""

from claimscope.config import Settings

__all__ = ["Settings"]
#: Stored layers of another version are made anew.
__version__ = "0.3"
