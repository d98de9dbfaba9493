"""Default timestamps and names for the predefined queries."""

from datetime import datetime, timedelta

# Last write time of the stored tables, and end time of the retained topic.
STORED_UNTIL = datetime.fromisoformat("2026-03-15T12:00+00:00")
TOPIC_END = datetime.fromisoformat("2026-03-27T12:00+00:00")

# Read query parameters.
WEEK_START = datetime.fromisoformat("2026-03-08T12:00+00:00")
SUMMARY_END = datetime.fromisoformat("2026-03-15T11:55+00:00")
FEATURED_PRODUCT = "Tulvane Tea Flask"

# The shop's UTC offset, and the timezone-naive cutoff before which raw orders used local time instead of UTC.
SHOP_UTC_OFFSET = timedelta(hours=5, minutes=30)
LOCAL_TIMESTAMPS_UNTIL = datetime.fromisoformat("2026-03-05T00:00")

# Maintenance and failure simulations.
RETENTION_CUTOFF = datetime.fromisoformat("2026-03-12T12:00+00:00")
OUTAGE_START = datetime.fromisoformat("2026-03-21T00:00+00:00")

# Detector run schedule.
FIRST_PASS = datetime.fromisoformat("2026-03-05T11:50+00:00")
LAST_PASS = datetime.fromisoformat("2026-03-15T23:50+00:00")
PASS_INTERVAL = timedelta(hours=12)

# Live detector outage simulation: the first attempt, and the first and last failing attempts.
FIRST_ATTEMPT = datetime.fromisoformat("2026-03-15T11:55+00:00")
STORAGE_OUTAGE = (
    datetime.fromisoformat("2026-03-15T11:56:30+00:00"),
    datetime.fromisoformat("2026-03-15T11:58+00:00"),
)

# Train/test split time for each model. The last one is timezone-naive.
CLASSIFIER_SPLIT = datetime.fromisoformat("2026-03-12T00:00+00:00")
FORECAST_CUTOFF = datetime.fromisoformat("2026-03-14T12:00+00:00")
FAILURE_MODEL_SPLIT = datetime.fromisoformat("2026-03-13T00:00")
