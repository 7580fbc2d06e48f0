"""SQL arithmetic that represents missing values as null and never fails on division by zero."""

INFINITY = "double('inf')"


def nan_as_null(value: str) -> str:
    return f"nanvl({value}, NULL)"


def is_infinite(value: str) -> str:
    return f"abs({value}) = {INFINITY}"


def finite_or(value: str, replacement: str) -> str:
    """Return ``value``, or ``replacement`` if it is null, NaN or infinite."""
    return f"IF(abs({value}) < {INFINITY}, {value}, {replacement})"


def difference(minuend: str, subtrahend: str) -> str:
    return nan_as_null(f"{minuend} - {subtrahend}")


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide, returning signed infinity for x / 0 and null for 0 / 0 or any other undefined result."""
    return nan_as_null(
        f"IF({denominator} = 0, {numerator} * {INFINITY}, {numerator} / {denominator})"
    )


def widen_count(count: str) -> str:
    """Cast a count to a type wide enough to multiply by another count without overflow."""
    return f"CAST({count} AS DECIMAL(38, 0))"


def fraction_sort_key(numerator: str, denominator: str, digit_bits: int = 16) -> str:
    """Build an exact sort key for fractions in [0, 1], including those that are equal as doubles.

    The key is six digits of long division, enough to distinguish fractions whose denominators have
    fewer than ``3 * digit_bits`` bits. The default suits bigints; ``widen_count`` operands allow 30.
    """
    digits, remainder = [], numerator
    for _ in range(6):
        shifted = f"({remainder}) * {2**digit_bits}"
        digits.append(f"({shifted}) div ({denominator})")
        remainder = f"({shifted}) % ({denominator})"
    return f"array({', '.join(digits)})"
