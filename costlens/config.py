"""Business constants and default run parameters.

Every operator takes these as arguments; the values here are only defaults.
"""

from __future__ import annotations

import datetime as dt

# Sales organisations analysed by the detectors.
ORGS_IN_SCOPE: tuple[str, ...] = ("1005", "1030", "1060", "2010", "2030")

# Articles never analysed (non-stock items).
EXCLUDED_ARTICLES: tuple[str, ...] = ("ZPRD",)

# Materiality floor on abs(cost change) * quantity, per sales organisation.
# Organisations missing from the map are never material.
MATERIALITY: dict[str, float] = {
    "1005": 8000.0,
    "1030": 8000.0,
    "1060": 200.0,
    "2010": 800.0,
    "2030": 800.0,
}

# Sales units written for cartons; all of them mean the carton unit "CAR".
CARTON_UNITS: tuple[str, ...] = ("CA1", "CA2", "CA3")
CARTON_UNIT = "CAR"

# Manual stock revaluations in the general ledger: these accounts, this
# document type, posted by a person (user name without "batch").
REVALUATION_ACCOUNTS: tuple[str, ...] = ("0000413160", "0000423240")
REVALUATION_DOC_TYPE = "PR"
BATCH_USER_MARK = "batch"

# Last reported day of a run and its look-back, in days, per job.
DEFAULT_AS_OF = dt.date(2026, 8, 28)
PEER_LOOKBACK_DAYS = 364
SCHEDULED_LOOKBACK_DAYS = 60
HIERARCHY_LOOKBACK_DAYS = 37

# First run day of the jobs that look back over a range of daily runs; the range ends at DEFAULT_AS_OF.
REVISIONS_FROM = dt.date(2026, 8, 1)
BACKFILL_FROM = dt.date(2026, 8, 15)

# Price intervals without a successor stay open this many days after "today".
OPEN_PRICE_DAYS = 364

# Rolling statistics look back this many calendar days plus the day itself.
ROLLING_DAYS = 7

# Departure threshold in standard deviations.
Z_LIMIT = 2.0
# Review clamps z-scores to +/- this value.
Z_CLIP = 3.0

# Hierarchy scoring jitters the measure by +/- this share before taking its
# standard deviation, so that a flat series keeps a small spread.
JITTER_RATE = 0.005
JITTER_SEED = 0

# Error-probability model p = exp(a + b * min(|relative change|, 1)).
ERROR_MODEL_A = -5.4610
ERROR_MODEL_B = 4.6957

# Posting score weight for a "yes" flag; "is_null" scores half of it.
POSTING_WEIGHT = 0.11

# A manual revaluation is expected within this many days of an anomalous day.
POSTING_FOLLOW_UP_DAYS = 14
# A resolved row whose series is anomalous again within this many days reopens.
REOPEN_DAYS = 7

# A unit cost jumps when it changes by more than this factor.
COST_JUMP_FACTOR = 1.1
# Cut-offs of the peer-spread z-score that a backtest compares.
BACKTEST_CUTOFFS: tuple[float, ...] = (1.25, 1.75, 2.0, 2.25)

# A below-cost run is reported from this many consecutive days on.
BELOW_COST_MIN_DAYS = 7

# Review defaults.
REVIEW_MIN_IMPACT = 100.0
REVIEW_QUEUE_ROWS = 10_000
REVIEW_DAY = dt.date(2026, 8, 27)

# Bulk stamping defaults for decisions made from an exported grid.
BULK_RESOLUTION = "Unresolved"
BULK_ADJUSTMENT = "Do not know"
BULK_COMMENT = "bulk review"
BULK_AT = dt.datetime(2026, 8, 29, 0, 0, 0, tzinfo=dt.timezone.utc)

# Accepted reviewer answers.
RESOLUTIONS: tuple[str, ...] = ("Resolved", "Unresolved")
ADJUSTMENTS: tuple[str, ...] = ("Adjustment Required", "No Adjustment Required", "Do not know")

# Largest single JSON record accepted by the decision log (8 Mi characters).
MAX_RECORD_CHARS = 8 * 1024 * 1024


def window_start(as_of: dt.date, lookback_days: int) -> dt.date:
    """First day of the reporting window [as_of - lookback, as_of]."""
    return as_of - dt.timedelta(days=lookback_days)
