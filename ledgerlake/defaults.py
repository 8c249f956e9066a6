"""Default job settings."""

from datetime import date

BASE_CURRENCY = "VND"
TOPIC_PREFIX = "ledger.public."

# The quarter that the standard reports cover. Scheduled runs pass their own dates.
PERIOD_START = date(2025, 4, 1)
REPORTING_DATE = date(2025, 6, 30)
MONTH_ENDS = (date(2025, 4, 30), date(2025, 5, 31), REPORTING_DATE)
DAILY_RUN_DATE = date(2025, 7, 7)
