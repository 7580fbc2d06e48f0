"""Deterministic random values and digests that depend on row content, never on order or partitioning.

A retried task therefore generates the same values as the failed attempt.
"""

from loanloom.functions.expressions import literal


def seeded_hash(seed: int, salt: str, key: str) -> str:
    """Return a pseudorandom 64-bit hash of the key. Different salts give independent hashes."""
    return f"xxhash64({literal(seed)}, {literal(salt)}, {key})"


def seeded_uniform(seed: int, salt: str, key: str) -> str:
    """Return a uniformly distributed double in [0, 1)."""
    return (
        f"(shiftrightunsigned({seeded_hash(seed, salt, key)}, 11) / {literal(2.0**53)})"
    )


def seeded_randint(seed: int, salt: str, key: str, upper_bound: int | str) -> str:
    """Return a uniformly distributed integer from 1 to ``upper_bound``, inclusive."""
    return f"(pmod({seeded_hash(seed, salt, key)}, {upper_bound}) + 1)"


def content_digest(text: str) -> str:
    """Build an aggregate expression that fingerprints a multiset of strings as 64 hex digits.

    The digest is the SHA-256 of 'count:sum', where the sum is over the first 15 hex digits of each
    string's SHA-256. The sum is order-independent, so no sort is needed.
    """
    row_hash = f"CAST(conv(substr(sha2({text}, 256), 1, 15), 16, 10) AS DECIMAL(38, 0))"
    return f"sha2(concat(count({text}), ':', coalesce(sum({row_hash}), 0)), 256)"
