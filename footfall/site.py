"""Site constants: the shop's key URLs and the default country and period for reports."""

HOME_URL = "/"
BASKET_URL = "/basket"
PAYMENT_URL = "/pay"
ITEM_PREFIX = "/item/"
SEARCH_PREFIX = "/find?"
SEARCH_PARAMETER = "text"

# Inactivity timeout: a gap longer than this ends a session.
SESSION_GAP_SECONDS = 1800

REPORT_COUNTRY = "UA"
REPORT_START = "2025-09-15 00:00:00"
REPORT_END = "2025-09-18 23:59:59"
TOP_PAGES = 5

# Load timestamp assigned to pages backfilled from existing views.
BACKFILL_TIME = "2025-10-06 00:00:00"

# Train/test split: models train on views before this date and predict those on or after it.
MODEL_CUTOFF = "2025-09-29"
