"""Map between meter codes and meter type names."""

from pyspark.sql import Column
from pyspark.sql.functions import get, lit

from meterspark.functions import ColumnOrName, as_column
from meterspark.schemas import require_one_of

# Meter type names, indexed by meter code (0 to 3).
METER_TYPES = ("electricity", "chilledwater", "steam", "hotwater")


def meter_code(name: str) -> int:
    """Return the code for a meter type name."""
    require_one_of("meter type", name, METER_TYPES)
    return METER_TYPES.index(name)


def meter_type(code: ColumnOrName = "meter") -> Column:
    """Return the type name for a meter code, or null if the code is unknown or null."""
    return get(lit(list(METER_TYPES)), as_column(code))


def is_known_meter(code: ColumnOrName = "meter") -> Column:
    """Return whether a code maps to a known meter type, or null if the code is null."""
    return as_column(code).between(0, len(METER_TYPES) - 1)
