"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw network spellings that the source exports use for the three public
# administrations; after lower-casing they are recoded to the single public
# network value.  Everything else (including 'privada', 'publica', 'total',
# stray spaces and null) passes through lower-cased and otherwise unchanged.
PUBLIC_NETWORKS = ["estadual", "municipal", "federal"]
PUBLIC_NETWORK = "pública"

# Gauge of the what-if page: probability percent bands and the alert marker.
BAND_EDGES = (50.0, 80.0)
BAND_NAMES = ("low", "medium", "high")
ALERT_PERCENT = 90.0
STATUS_HIGH = "Alto Risco"
STATUS_LOW = "Baixo Risco"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A double column with NaN read as missing."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def normalize_network(c: str | Column) -> Column:
    """Lower-case a network and recode the public administrations."""
    low = F.lower(_col(c))
    return F.when(low.isin(*PUBLIC_NETWORKS), F.lit(PUBLIC_NETWORK)).otherwise(low)


def percent_of(part: str | Column, whole: str | Column) -> Column:
    """``part / whole * 100``; null instead of an error when ``whole`` is 0."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double")) * F.lit(100.0)


def round_half_even(c: str | Column, digits: int = 2) -> Column:
    """Round the binary double scaled by 10**digits, ties to even.

    ``round``/``bround`` work on the decimal expansion and turn 1.015 into
    1.02; scaling the double first and rounding half to even gives 1.01, as
    the dashboard tables show.
    """
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over rows where both values are present.

    Built from the regression sums so that a constant column or a single
    pair yields null rather than a divide-by-zero error.
    """
    xc, yc = _col(x), _col(y)
    sxy = F.regr_sxy(yc, xc)
    sxx = F.regr_sxx(yc, xc)
    syy = F.regr_syy(yc, xc)
    denominator = F.sqrt(sxx * syy)
    return F.when(denominator > 0, F.try_divide(sxy, denominator))


def risk_status(prediction: str | Column) -> Column:
    """Name of the predicted class."""
    return F.when(_col(prediction) == 1, F.lit(STATUS_HIGH)).otherwise(F.lit(STATUS_LOW))


def risk_band(percent: str | Column) -> Column:
    """Gauge band of a probability percent: [0, 50) low, [50, 80) medium, else high."""
    p = _col(percent)
    return (F.when(p < BAND_EDGES[0], F.lit(BAND_NAMES[0]))
            .when(p < BAND_EDGES[1], F.lit(BAND_NAMES[1]))
            .when(p.isNotNull(), F.lit(BAND_NAMES[2])))


def risk_alert(percent: str | Column) -> Column:
    """True when the probability percent reaches the gauge's alert marker."""
    return _col(percent) >= F.lit(ALERT_PERCENT)


def with_risk_labels(df, probability: str = "probability", prediction: str = "prediction"):
    """Add percent, status, band and alert columns for scored rows."""
    percent = F.col(probability) * F.lit(100.0)
    return (df.withColumn("percent", percent)
              .withColumn("status", risk_status(prediction))
              .withColumn("band", risk_band("percent"))
              .withColumn("alert", risk_alert("percent")))
