"""SQL expression builders for parsing CSV fields, detecting missing values and inferring types."""

from loanloom.functions.expressions import literal, literal_array

UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"

# Tokens that are read as null.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

# Accepted number formats, keyed by SQL type.
NUMBER_PATTERNS = {
    "bigint": r"\A[+-]?[0-9]++\z",
    "double": r"\A(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|-?inf)\z",
}

_TYPE_WIDENING_ORDER = ("bigint", "double", "string")

# Matches a quoted section at the start of a field.
_QUOTED_FIELD_PATTERN = r'(?<![^,\r\n])"(?:[^"]++|"")*+"'


def has_unclosed_quote(record: str) -> str:
    """Return a predicate that checks whether a raw record ends inside a quoted field."""
    return f"""(contains({record}, '"') AND regexp_replace({record}, r'{_QUOTED_FIELD_PATTERN}', '') RLIKE r'(^|,)"')"""


def count_fields(record: str) -> str:
    return f"(regexp_count(regexp_replace({record}, r'{_QUOTED_FIELD_PATTERN}', ''), ',') + 1)"


def is_present(field: str) -> str:
    return (
        f"coalesce({field} NOT IN ({', '.join(map(literal, MISSING_TOKENS))}), false)"
    )


def parse_field(field: str, sql_type: str) -> str:
    """Return an expression that casts the field to ``sql_type``, yielding null if it is missing or invalid."""
    pattern = NUMBER_PATTERNS.get(sql_type)
    is_valid = f"{field} RLIKE r'{pattern}'" if pattern else is_present(field)
    return f"IF({is_valid}, try_cast({field} AS {sql_type}), NULL)"


def parse_number_fast(field: str, sql_type: str) -> str:
    """Return a regex-free fast path of ``parse_field`` for numeric fields. Only handles values ending in a digit.

    The guards reject other input that a cast would accept: whitespace, suffixes, words and hexadecimal numbers.
    """
    has_no_invalid_chars = " AND ".join(
        f"NOT contains({field}, '{char}')"
        for char in {"bigint": ".", "double": "xX"}[sql_type]
    )
    is_plain_number = f"{field} >= '+' AND {field} < ':' AND contains('0123456789', substring({field}, -1)) AND {has_no_invalid_chars}"
    return f"IF({is_plain_number}, try_cast({field} AS {sql_type}), NULL)"


def type_rank(field: str) -> str:
    """Return an expression for the rank of the narrowest type that fits the field, or null if it is missing.

    Most numbers need only one regex evaluation.
    """
    return f"""CASE WHEN {field} IS NULL THEN NULL
                    WHEN NOT contains({field}, '.') AND {parse_field(field, "bigint")} IS NOT NULL THEN 0
                    WHEN {field} RLIKE r'{NUMBER_PATTERNS["double"]}' THEN 1
                    WHEN {is_present(field)} THEN 2 END"""


def inferred_type(rank: str) -> str:
    """Return an aggregate over ``type_rank`` that picks the widest type seen, or double if all values are missing."""
    return f"coalesce({literal_array(_TYPE_WIDENING_ORDER, 'string')}[max({rank})], 'double')"
