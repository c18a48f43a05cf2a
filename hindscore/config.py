"""Domain constants shared across modules."""

PUBLIC = "public"
VENDOR = "vendor"
SOURCES = (PUBLIC, VENDOR)

MEASURES = (
    "temp_f",
    "precip_prob_pct",
    "cloud_cover_pct",
    "wind_speed_mph",
    "wind_dir_deg",
)

HTTP_OK = 200

# Lead-time bucket edges in hours, and the bucket used for next-day scheduling.
BUCKET_EDGES = (0, 6, 24, 48, 72, 168)
NEXT_DAY_BUCKET = "24-48h"

# Window of public snapshots used to score a date, in days before and after it.
SNAPSHOT_DAYS_BEFORE = 8
SNAPSHOT_DAYS_AFTER = 1

# Vendor files use this time zone. A morning file is treated as issued at VENDOR_ISSUE_HOUR (UTC),
# and is scored for its own date and the following VENDOR_DAYS_AHEAD days.
VENDOR_TIME_ZONE = "America/New_York"
VENDOR_ISSUE_HOUR = 14
VENDOR_DAYS_AHEAD = 1

# Minimum forecast-observation pairs needed to report an MAE, rely on it, and declare a winner.
MIN_PAIRS_USABLE = 30
MIN_PAIRS_RELIABLE = 100
MIN_PAIRS_CONCLUSIVE = 200

# An MAE this large, in degrees Fahrenheit, indicates a Celsius/Fahrenheit unit mismatch.
UNIT_ERROR_MAE_THRESHOLD = 40.0

# Errors that differ by less than this are treated as a tie.
TIE_TOLERANCE = 1e-9
