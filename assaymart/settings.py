"""Business constants for the mart."""

from datetime import datetime, timedelta

# Loading: initial watermark, lookback for late-arriving rows, and retry policy for failed steps.
FIRST_WATERMARK = datetime(2000, 1, 1)
OVERLAP = timedelta(days=1)
STEP_RETRIES = 2
RETRY_DELAY = timedelta(minutes=5)

# Patients: pseudonym format, order count above which an identity needs manual review, and maximum age.
PSEUDONYM_PREFIX = "p_"
PSEUDONYM_DIGITS = 12
REVIEW_THRESHOLD = 15
MAX_AGE = 120

# Histories: number of prior cases to retain, and the key suffix used in delta documents.
HISTORY_DEPTH = 5
DELTA_SUFFIX = "_delta_pct"

# Source system codes for sex, as stored in the mart.
MALE = "1"
FEMALE = "2"

# A reference range spans this many standard deviations to either side of the mean.
CENTRAL_95_PERCENT = 1.96

# Standard codes of the assays that reports reference explicitly.
BLOOD_COUNT_CODE = "CBC"
CHEMISTRY_CODE = "BIO"
CONTROL_CODE = "QC"

# Timestamps assumed by the predefined queries: the source extract and the previous mart refresh.
EXTRACT_TIME = datetime(2026, 4, 1)
PREVIOUS_RUN_TIME = datetime(2026, 3, 24, 12)
