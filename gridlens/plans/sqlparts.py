"""Fragments for the DuckDB statements that state what each job returns.

The statements run over the same tables, registered as views under their
table names, and serve as independent checks of the Spark jobs.  Means are
rounded with exact integer arithmetic on cents so that ties round half away
from zero exactly as the decimal arithmetic of the jobs does.
"""

from __future__ import annotations

# Default reporting instant: the midnight that ends the last day with readings.
CLOCK = "(select date_trunc('day', max(event_time)) + interval 1 day from energy_readings)"

# Default building of single-building reports: the first enabled building by id.
FIRST_BUILDING = "(select min(building_id) from building_info where status = 1)"


def since(hours: int | None = None, days: int | None = None) -> str:
    if hours is not None:
        return f"({CLOCK} - interval {int(hours)} hour)"
    return f"({CLOCK} - interval {int(days)} day)"


def exact_mean(total: str, count: str, digits: int) -> str:
    """Round ``total / count`` half away from zero; ``total`` has 2 decimals."""
    cents = f"cast(({total}) * 100 as hugeint)"
    unit = 10 ** (2 - digits)
    den = f"(({count}) * {unit})"
    return (
        f"(cast(sign({cents}) * ((2 * abs({cents}) + {den}) // (2 * {den})) as double) / {10 ** digits})"
    )


def round_dec(expr: str, digits: int) -> str:
    """Half-away rounding through decimal, returned as double."""
    return f"cast(round(cast({expr} as decimal(38,12)), {digits}) as double)"
