"""caskmart: a Spark-native sales mart for wholesale spirits invoice lines.

Raw invoice lines become a month-partitioned sales fact, calendar, store,
product and vendor dimensions, a pre-joined reporting table, a one-row
health report, data-quality checks and dashboard aggregates. Every step is
a DataFrame function, so Catalyst plans the whole build and the work runs
on the cluster, not in Python.
"""

from caskmart.params import BuildParams

__all__ = ["BuildParams"]
