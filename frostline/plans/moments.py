"""Default dates and timestamps for the built-in queries."""

from datetime import date, datetime

# The archives end at ARCHIVE_END; the captured topics span ARCHIVE_END to TOPICS_END.
ARCHIVE_END = datetime(2024, 3, 11)
TOPICS_END = datetime(2024, 4, 1)

# The archive's last week is held out from training.
HOLDOUT_START = datetime(2024, 3, 4)

# The initial load of the persisted ledger and compacted archives uses records received before this cutoff.
BACKFILL_START = datetime(2024, 3, 4, 12)

# Start of the first week of the demand forecast backtest.
BACKTEST_START = date(2024, 2, 19)

# Rollout times at which the rescaled delivery and inventory models start scoring live messages.
DELIVERY_ROLLOUT = datetime(2024, 3, 18)
INVENTORY_ROLLOUT = datetime(2024, 3, 25)
