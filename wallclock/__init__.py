"""wallclock: explain where the wall-clock time of Spark applications went.

The library reads Spark event logs of many runs at once and splits each run's time
into driver work, scheduling delay, serialization, shuffle, user-named compute
phases and waiting for stragglers.  Every result is a Spark DataFrame.

Entry points:

* :class:`wallclock.plans.profile.Profile` wires the raw log lines, the run
  catalogue and the configuration tables into every operator.
* :mod:`wallclock.operators` holds the operators as plain DataFrame functions.
* :mod:`wallclock.plans.jobs` holds the batch jobs that write tables.
* :mod:`wallclock.streaming` holds the Structured Streaming jobs.
"""

from wallclock.plans.profile import Profile
from wallclock.sources.tables import TABLE_NAMES, read_tables

__all__ = ["Profile", "TABLE_NAMES", "read_tables"]
