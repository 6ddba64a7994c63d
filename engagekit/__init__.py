"""engagekit: product-usage analytics as Spark DataFrame jobs.

Turns raw product telemetry, the user directory and CRM accounts into
staged base tables, daily event summaries, monthly engagement tiers,
cohort retention, firm health trends and power-user rankings, and runs
the data-quality checks that guard them.  Every operator is a function
from DataFrames to a DataFrame built from Spark's own expressions, so
Catalyst plans, prunes and distributes the work.
"""

from engagekit.settings import ReportSettings, DEFAULT_SETTINGS

__all__ = ["ReportSettings", "DEFAULT_SETTINGS"]
