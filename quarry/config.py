"""Default run parameters.

Every job takes ``as_of`` (the business date used instead of the clock) and
``load_ts`` (the load timestamp stamped on silver rows) as arguments.  Pinning
them makes a rerun reproduce the same tables; these are the defaults used
when a caller gives none.
"""

from __future__ import annotations

import datetime as _dt

# Business date of a run: birth dates after it are impossible, ages and
# recency are measured up to it.
AS_OF = _dt.date(2026, 3, 31)

# Load timestamp written to dwh_create_date of every silver row.
LOAD_TS = _dt.datetime(2026, 3, 31, 0, 0, 0)

# Text that stands for an unknown code or label.
UNKNOWN = "n/a"

# A table is broadcast to a join only when it holds at most this many rows.
BROADCAST_MAX_ROWS = 2_000_000

# Landing deliveries with more bad lines than this are rejected whole.
MAX_BAD_LINES = 10

# Source files: bad lines tolerated per file before the table load fails.
MAX_REJECTED_ROWS = 10
