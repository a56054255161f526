"""Default dates for the built-in queries."""

from datetime import date

RUN_DATE = date(2024, 1, 16)

# Models are trained on events before this date and evaluated on events on or after it.
TRAINING_CUTOFF = date(2024, 1, 1)
