"""Helpers for building SQL expression strings.

An expression repeated over many columns takes one Py4J call as a SQL string, whereas the Column
API makes several calls per operator.
"""


def quoted(name: str) -> str:
    """Quote and escape a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double_sql(number: float) -> str:
    """Format a number as a SQL expression that round-trips to exactly the same double."""
    return f"double('{float(number)!r}')"


def finite_sql(name: str) -> str:
    """Build SQL that casts a column to double and replaces NaN and infinite values with null."""
    value = f"double({quoted(name)})"
    # Infinity times zero is NaN. This generates a third as much code as a comparison,
    # which keeps wide projections below the JVM's size limit for JIT compilation.
    return f"nanvl({value} * 0 + {value}, NULL)"
