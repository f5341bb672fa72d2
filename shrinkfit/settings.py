"""Default parameters for the study. Callers can override them through function arguments."""

# Bounds of the rating scale, which uses half-star increments.
MIN_RATING = 0.5
MAX_RATING = 5.0

# Fraction of rows sampled for a holdout, and the seeds for the outer (validation) and inner (test) splits.
HOLDOUT_SHARE = 0.1
VALIDATION_SEED = 1
TEST_SEED = 2

# Default regularization strength when not tuned: for the item-only model, and for models with a user effect.
ITEM_LAMBDA = 1.6
SHARED_LAMBDA = 4.6

# Groups with fewer ratings than these thresholds are considered sparse.
SPARSE_ITEM_THRESHOLD = 5
SPARSE_USER_THRESHOLD = 20
MODERATE_USER_THRESHOLD = 30
# Users or items with at least this many ratings are considered highly active.
HIGH_ACTIVITY_THRESHOLD = 250

# Bin counts for coarse, default and fine histograms.
COARSE_BINS = 10
DEFAULT_BINS = 30
FINE_BINS = 50

# Length of top-k lists, and the minimum rating for a movie to count as relevant to a user.
DEFAULT_TOP_K = 10
RELEVANCE_THRESHOLD = 4.0

# Decimal places used when comparing computed scores and when displaying error metrics.
COMPARISON_DECIMALS = 9
DISPLAY_DECIMALS = 5
