"""Default analysis parameters. Each can be overridden through a function argument."""

# Country used for single-country reports.
FOCUS_COUNTRY = "Veldrith"
# Random seed for splitting rows into the test set and training folds.
SEED = 123456

# Row limits for general rankings and vertex centrality rankings.
TOP_K = 20
TOP_CENTRAL = 10

# Case counts that must be exceeded to appear in the rate and mobility rankings.
MIN_CASES_FOR_RATES = 10_000
MIN_CASES_FOR_MOBILITY = 5_000

# Exclusive distance thresholds for neighbouring countries and nearby places.
NEIGHBOUR_KM = 700
NEARBY_KM = 30
# Maximum number of hops in a country's neighbourhood.
NEIGHBOURHOOD_HOPS = 2

# Hyperparameter grid for model selection.
LINKS = ("identity", "log")
MAX_ITERS = (10, 50, 100)
REG_PARAMS = (0.1, 0.5, 0.7)
# Hyperparameter grid for Tweedie families and power link functions.
VARIANCE_POWERS = (1.0, 1.3, 1.6)
LINK_POWERS = (0.0, 0.25, 0.5)

# Round means to this many decimals before comparing, so that summation order cannot break a tie.
DECIMALS = 9
