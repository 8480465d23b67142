"""Default job arguments.

Batch jobs never read the wall clock, so reruns and Spark task retries are deterministic. Each job
takes its timestamps as arguments; these defaults describe an export taken on 2024-01-31.
"""

from datetime import UTC, date, datetime

EXPORT_TIME = datetime(2024, 1, 31, tzinfo=UTC)
BACKUP_TIME = datetime(2024, 1, 10, tzinfo=UTC)
RESTORE_TIME = datetime(2024, 1, 20, tzinfo=UTC)
TRAINING_CUTOFF = datetime(2024, 1, 1, tzinfo=UTC)

FIRST_REPORT_DAY = date(2023, 7, 1)
LAST_REPORT_DAY = date(2024, 1, 30)
FIRST_FORECAST_DAY = date(2024, 1, 17)

# Default tenant for single-tenant jobs.
EXAMPLE_TENANT = "quorvane"
