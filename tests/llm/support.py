"""Synthetic text generators and brute-force reference implementations shared by the corpus tests."""

import random
import re
from collections.abc import Callable, Mapping
from itertools import combinations

from loanloom.functions.frames import create_local_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "a\0b",
    "É é İ ß",
    "a\N{NO-BREAK SPACE}b\x1cc\x85d",
    "日本語 😀",
    "12 3!",
]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "id row score words block node digest leaf key epoch order place part rank label vector count"


def documents(spark, rows, schema: str = DOCUMENTS_SCHEMA):
    """Create a multi-partition DataFrame that includes a column for every conflicting name."""
    df = create_local_df(spark, rows, schema).repartition(3)
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS `{name}`"
            for name in CONFLICTING_COLUMN_NAMES.split()
            if name not in df.columns
        ),
    )


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi ne su ta ri po"
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def brute_force_components(
    items: Mapping[int, object], are_linked: Callable
) -> dict[int, tuple[int, int]]:
    """Map each id to the smallest id in its connected component and its degree, by comparing all pairs."""
    components, degrees = {key: {key} for key in items}, dict.fromkeys(items, 0)
    for left, right in combinations(items, 2):
        if are_linked(items[left], items[right]):
            degrees[left] += 1
            degrees[right] += 1
            if components[left] is not components[right]:
                merged = components[left] | components[right]
                components |= dict.fromkeys(merged, merged)
    return {key: (min(components[key]), degrees[key]) for key in items}
