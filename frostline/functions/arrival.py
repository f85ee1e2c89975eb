"""Detection of late-arriving messages."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum delay between event time and arrival time that the event-time streams accept.
ALLOWED_LATENESS = timedelta(seconds=600)


def is_late_arrival(allowed_lateness: timedelta = ALLOWED_LATENESS) -> Column:
    """Check lateness from the message's own ``ts`` and ``received_at``, so other senders' clock skew has no effect."""
    return F.col("received_at") - F.col("ts") > allowed_lateness
