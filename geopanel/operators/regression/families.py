"""Tweedie families and power link functions for generalised linear models.

The label's variance is proportional to its mean raised to ``variance_power``: 0 is Gaussian, 1 is
Poisson and 2 is gamma. The linear predictor is the mean raised to ``link_power``, or the log of the
mean when the power is 0. These match MLlib's ``variancePower`` and ``linkPower``.
"""

from pyspark.sql import DataFrame

# A link function is specified by name or by power.
Link = str | float
NAMED_LINKS = {"inverse": -1.0, "log": 0.0, "sqrt": 0.5, "identity": 1.0}

# A power link has no valid mean for a linear predictor <= 0. Below this floor, which assumes labels
# scaled to a mean of 1, the loss is extrapolated quadratically to push the predictor back up.
_ETA_FLOOR_SQL = "pow(0.01D, greatest(1, link_power, -2 * link_power))"

# Each step derives columns from earlier steps. The loss is differentiated with respect to the log
# of the mean, then the chain rule gives the derivatives with respect to the linear predictor.
_LOSS_STEPS = (
    {
        "held": f"if(link_power = 0 OR eta >= 0.01D, eta, greatest(eta, {_ETA_FLOOR_SQL}))"
    },
    {
        "shortfall": "eta - held",
        "log_mean": "if(link_power = 0, held, ln(held) / link_power)",
        "rate": "if(link_power = 0, 1D, 1 / (link_power * held))",
        "rise": "2 - variance_power",
        "fall": "variance_power - 1",
    },
    {
        "expected": "if(rise = link_power AND rise <> 0, held, exp(rise * log_mean))",
        "observed": "if(fall = 0, label, label * exp(-fall * log_mean))",
    },
    {
        "held_slope": "(expected - observed) * rate",
        "information": "expected * rate * rate",
    },
    {
        "loss": "if(rise = 0, log_mean, expected / rise)"
        " + if(fall = 0, -label * log_mean, observed / fall)"
        " + shortfall * (held_slope + shortfall * information / 2)",
        "slope": "held_slope + shortfall * information",
        "curvature": "if(shortfall < 0, information,"
        " ((rise - link_power) * expected + (fall + link_power) * observed) * rate * rate)",
    },
)


def link_power(link: Link) -> float:
    """Resolve a link to its numeric power."""
    if isinstance(link, str) and link not in NAMED_LINKS:
        raise ValueError(
            f"The links are {', '.join(NAMED_LINKS)} or a power, not {link}"
        )
    return float(NAMED_LINKS.get(link, link))


def link_name(link: Link) -> str:
    """Return the link's standard name, or ``power <p>`` if it has none."""
    power = link_power(link)
    return next(
        (name for name, value in NAMED_LINKS.items() if value == power),
        f"power {power:g}",
    )


def mean_sql(eta: str, power: str) -> str:
    """Build SQL for the inverse link. Except for identity and log, ``eta`` is clipped at 0."""
    return (
        f"CASE {power} WHEN 0 THEN exp({eta}) WHEN 1 THEN {eta}"
        f" ELSE pow(if({eta} < 0, 0, {eta}), try_divide(1, {power})) END"
    )


def is_convex(variance_power: float, link: Link) -> bool:
    """Return whether the loss is convex everywhere, regardless of the labels."""
    return 1 <= variance_power + link_power(link) <= 2


def with_loss_terms(df: DataFrame) -> DataFrame:
    """Add the per-row ``loss`` and its derivatives with respect to the linear predictor ``eta``.

    ``slope`` and ``curvature`` are the first and second derivatives. ``information`` is the Fisher
    information (the expected second derivative), which is never negative. The input must contain
    ``label``, ``eta``, ``variance_power`` and ``link_power``.
    """
    for step in _LOSS_STEPS:
        df = df.selectExpr("*", *(f"{expr} AS {name}" for name, expr in step.items()))
    return df
