"""Fixed domain values: usage ratios, display labels, categories and tiers.

The values below define results (a different ratio is a different answer), so
they are kept together here as plain literals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Usage split ratios (lighting, ac, outlet) by exact building type text.
USAGE_RATIOS = {
    "teaching": (0.35, 0.45, 0.20),
    "dormitory": (0.25, 0.50, 0.25),
    "library": (0.30, 0.55, 0.15),
    "canteen": (0.20, 0.30, 0.50),
    "office": (0.35, 0.45, 0.20),
    "gym": (0.30, 0.40, 0.30),
}
# Ratios for any other, null or unknown building type.
DEFAULT_USAGE_RATIOS = (0.33, 0.34, 0.33)
# Usage categories, in output order.
SUB_TYPES = ("lighting", "ac", "outlet")

# Display labels of usage categories; other codes are their own label.
SUB_TYPE_LABELS = {"lighting": "Lighting", "ac": "Air conditioning", "outlet": "Outlets"}

# Display category by the first substring found in the building type (case-sensitive).
CATEGORY_RULES = (
    ("teach", "academic"),
    ("office", "office"),
    ("dorm", "dormitory"),
    ("canteen", "canteen"),
    ("library", "library"),
)
DEFAULT_CATEGORY = "default"

# Alert severities the dashboards know.
KNOWN_SEVERITIES = ("info", "warning", "critical")

# Advice priority ranks; any other text ranks 0 and so sorts first.
PRIORITY_RANKS = ("high", "medium", "low")

# Forecast features and their display labels, in model input order.
FEATURES = ("is_daytime", "hour_sin", "hour_cos", "is_weekend")
FEATURE_LABELS = {
    "is_daytime": "Daytime",
    "hour_sin": "Hour sine",
    "hour_cos": "Hour cosine",
    "is_weekend": "Weekend",
}

# Carbon factors (kg per unit): the headline card and the trend-card variant.
CARBON_FACTOR = 0.72
TREND_CARBON_FACTOR = 0.785

# Peak hours are [PEAK_START, PEAK_END) of the UTC day.
PEAK_START, PEAK_END = 8, 22


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def building_category(building_type: Column | str) -> Column:
    """First matching category of the free-text building type, else ``default``."""
    t = _col(building_type)
    expr = None
    for needle, category in CATEGORY_RULES:
        cond = t.contains(needle)
        expr = F.when(cond, category) if expr is None else expr.when(cond, category)
    return F.coalesce(expr.otherwise(DEFAULT_CATEGORY), F.lit(DEFAULT_CATEGORY))


def power_level(current_value: Column | str) -> Column:
    """Status tier of a load: normal below 200, warning below 300, else critical."""
    v = _col(current_value)
    return F.when(v < 200, "normal").when(v < 300, "warning").otherwise("critical")


def load_tier(peak: Column | str) -> Column:
    """Load tier of a peak: high above 200, medium above 100, else normal."""
    p = _col(peak)
    return F.when(p > 200, "high").when(p > 100, "medium").otherwise("normal")


def sub_type_label(sub_type: Column | str) -> Column:
    """Display label of a usage category, falling back to the code itself."""
    mapping = F.create_map(*[F.lit(x) for kv in SUB_TYPE_LABELS.items() for x in kv])
    s = _col(sub_type)
    return F.coalesce(F.element_at(mapping, s), s)


def priority_rank(priority: Column | str) -> Column:
    """1 for high, 2 for medium, 3 for low, 0 for anything else including null."""
    ranks = F.array(*[F.lit(p) for p in PRIORITY_RANKS])
    return F.coalesce(F.array_position(ranks, _col(priority)), F.lit(0)).cast("int")


def is_peak_hour(hour: Column | str) -> Column:
    h = _col(hour)
    return (h >= PEAK_START) & (h < PEAK_END)


def usage_ratio(building_type: Column | str, sub_type: str) -> Column:
    """The ratio of one usage category for a building type, as ``decimal(3,2)``.

    Built as an inline ``CASE`` over the fixed table, so it needs no join.
    """
    idx = SUB_TYPES.index(sub_type)
    t = _col(building_type)
    expr = None
    for btype, ratios in USAGE_RATIOS.items():
        cond = t == F.lit(btype)
        val = F.lit(ratios[idx]).cast("decimal(3,2)")
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr.otherwise(F.lit(DEFAULT_USAGE_RATIOS[idx]).cast("decimal(3,2)"))


def alert_message(building: Column | str, value: Column | str, threshold: Column | str, kind: Column | str) -> Column:
    """Human-readable alert text with the threshold at two decimals."""
    return F.format_string(
        "%s alert at building %s: load %.2f above %.2f",
        _col(kind),
        _col(building),
        _col(value).cast("double"),
        _col(threshold).cast("double"),
    )
