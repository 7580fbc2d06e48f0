import random

import pytest

from loanloom.llm.jaccard_join import jaccard_join
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    generate_text,
    split_words,
)
from tests.support import assert_rows_equal


def brute_force_jaccard_clusters(
    texts: dict[int, str | None], shingle_words: int = 5, threshold_pct: int = 80
) -> list[tuple]:
    def build_shingles(words: list[bytes]) -> set:
        return {
            tuple(words[start : start + shingle_words])
            for start in range(max(len(words) - shingle_words + 1, bool(words)))
        }

    shingle_sets = {
        doc_id: build_shingles(split_words(text)) for doc_id, text in texts.items()
    }
    components = brute_force_components(
        shingle_sets, lambda a, b: a and 100 * len(a & b) >= threshold_pct * len(a | b)
    )
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_id,
            n_links,
            doc_id == component_id,
        )
        for doc_id, (component_id, n_links) in components.items()
    ]


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def generate_near_duplicate_corpus() -> dict[int, str | None]:
    rng = random.Random(4)
    numbered_words = [f"n{i}" for i in range(160)]
    base_text = generate_text(rng, 120)
    shared_suffix = generate_text(rng, 70)
    long_text = generate_text(rng, 9_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *["One two", "ONE\ntwo ", "one two three", "é", "É"],
        *[apply_random_edits(rng, base_text, rng.randrange(4)) for _ in range(90)],
        *[
            f"{generate_text(rng, rng.randint(1, 40))} {shared_suffix}"
            for _ in range(50)
        ],
        *[" ".join(numbered_words[start : start + 100]) for start in range(0, 60, 8)],
        *[" ".join(f"e{i}" for i in range(length)) for length in (104, 84, 67)],
        *[
            long_text,
            apply_random_edits(rng, long_text, 60),
            apply_random_edits(rng, long_text, 900),
        ],
        *[generate_text(rng, rng.randint(1, 60)) for _ in range(40)],
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(("width", "percent", "group_size"), [(5, 80, 7), (2, 35, 256)])
def test_components_and_link_counts_match_brute_force(
    spark, width, percent, group_size
):
    texts = generate_near_duplicate_corpus()
    join_params = {
        "shingle_words": width,
        "threshold": percent / 100,
        "group_size": group_size,
        "block_bytes": 40_000,
    }
    assert_rows_equal(
        jaccard_join(documents(spark, texts.items()), **join_params),
        brute_force_jaccard_clusters(texts, width, percent),
    )


def test_deduplicates_ids_and_drops_null_ids(spark):
    rows = [(1, "a b"), (1, "a b"), (2, "a b"), (2, "z"), (None, "z"), (3, "Z")]
    assert_rows_equal(
        jaccard_join(documents(spark, rows)),
        brute_force_jaccard_clusters({1: "a b", 2: "z", 3: "Z"}),
    )


@pytest.mark.parametrize(
    "texts", [{}, {1: None, 2: "", 3: ""}], ids=["no rows", "no words"]
)
def test_input_without_shingles_has_no_links(spark, texts):
    assert_rows_equal(
        jaccard_join(documents(spark, texts.items())),
        brute_force_jaccard_clusters(texts),
    )
