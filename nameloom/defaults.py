"""Default job parameters. Each can be overridden through an argument of the jobs that use it."""

from datetime import UTC, date, datetime

# Reports use an explicit as-of time instead of the system clock, so they are reproducible.
AS_OF = datetime(2025, 7, 1, tzinfo=UTC)

# Monthly reports start with the first full month of the permanent registrar.
FIRST_MONTH = date(2019, 6, 1)

# Liquidity pool whose reserves (in micro-dollars and wei) are used to derive the ETH price.
PRICE_POOL = "0xaad53b15bc1b05de939ab969deb21e694dac135a"

# Timestamps of past refreshes, used by the jobs that replay history as incremental runs.
LAST_REFRESH = datetime(2024, 1, 1, tzinfo=UTC)
EARLIER_REFRESHES = (datetime(2022, 7, 1, tzinfo=UTC), LAST_REFRESH)

# The job that simulates a chain reorg rolls back all blocks at or after this time.
FORK_TIME = datetime(2025, 6, 1, tzinfo=UTC)

# Train/test cutoff: the renewal model is trained on terms that ended before this time and tested on later ones.
TRAIN_UNTIL = datetime(2023, 7, 1, tzinfo=UTC)
