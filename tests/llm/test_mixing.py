import random
from collections import Counter, defaultdict

import pytest

from loanloom.llm.mixing import MixtureLevel, build_mixture
from tests.llm.support import documents
from tests.support import assert_rows_equal, collect_rows

SCHEMA = "doc_id bigint, text string, domain string, lang string, source string"
LEVELS = [
    MixtureLevel("domain", {"web": 3, "books": 1, "spam": 0}),
    MixtureLevel("lang", {"en": 2}),
    MixtureLevel("source"),
]

# Word count per (domain, lang, source) leaf, to be split into ten-word documents.
SOURCE_SIZES = {
    ("web", "en", "big"): 2_000,
    ("web", "en", "tiny"): 20,
    ("web", "de", "big"): 2_000,
    ("books", "en", "big"): 150,
    ("books", None, None): 10,
    ("spam", "en", "big"): 500,
}


@pytest.mark.parametrize(
    ("total", "budgets"),
    [
        # The shortfall of "tiny" goes to the other English web source, and that of the null leaf to English books.
        (1_200, [560, 40, 300, 280, 20, 0]),
        # Web exceeds its 75% share only after the whole books domain is exhausted.
        (3_320, [1_960, 40, 1_000, 300, 20, 0]),
        (10**15, [4_000, 40, 4_000, 300, 20, 0]),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(spark, total, budgets):
    paths = [
        path for path, n_words in SOURCE_SIZES.items() for _ in range(n_words // 10)
    ]
    docs_df = documents(
        spark, [(doc_id, "w " * 10, *path) for doc_id, path in enumerate(paths)], SCHEMA
    )
    actual_budgets = {
        tuple(path): budget
        for path, *_, budget in collect_rows(
            build_mixture(docs_df, LEVELS, total).leaves
        )
    }
    assert actual_budgets == dict(zip(SOURCE_SIZES, budgets))


def test_each_leaf_yields_exact_prefix_of_shuffled_epochs(spark):
    rng = random.Random(9)
    paths = rng.choices(list(SOURCE_SIZES), [20, 1, 3, 4, 1, 1], k=600)
    rows = [
        (doc_id, "w\n" * rng.randint(1, 30), *path) for doc_id, path in enumerate(paths)
    ]
    rows += [
        *rows[:20],
        (None, "a b", *paths[0]),
        (700, "w " * 3_000, None, "", "x"),
        (701, None, *paths[0]),
    ]
    mixture = build_mixture(
        documents(spark, rows, SCHEMA), LEVELS, total_tokens=14_999, max_epochs=3
    )
    sampled_rows = mixture.documents.collect()
    assert sum(row.taken_tokens for row in sampled_rows) == 14_999 and {
        row.leaf for row in sampled_rows
    } == {"extra"}

    rows_by_leaf = defaultdict(list)
    for row in sorted(sampled_rows, key=lambda row: row.token_offset):
        rows_by_leaf[row.domain, row.lang, row.source].append(row)
    for path, _, leaf_tokens, budget in collect_rows(mixture.leaves):
        leaf_rows, offset = rows_by_leaf[tuple(path)], 0
        for row in leaf_rows:
            assert (row.token_offset, row.epoch, row.n_tokens) == (
                offset,
                offset // leaf_tokens,
                len(row.text.split()),
            )
            assert row.taken_tokens == min(row.n_tokens, budget - offset) > 0
            offset += row.taken_tokens
        assert offset == budget <= 3 * leaf_tokens
        full_epochs = [
            [row.doc_id for row in leaf_rows if row.epoch == epoch]
            for epoch in range(budget // leaf_tokens)
        ]
        expected_doc_counts = Counter(
            doc_id for doc_id, text, *doc_path in rows if text and doc_path == path
        )
        assert all(Counter(epoch) == expected_doc_counts for epoch in full_epochs)
        assert len(expected_doc_counts) < 9 or len(set(map(tuple, full_epochs))) == len(
            full_epochs
        )

    reordered_mixture = build_mixture(
        documents(spark, rows[::-1], SCHEMA).repartition(5),
        LEVELS,
        total_tokens=14_999,
        max_epochs=3,
    )
    assert_rows_equal(reordered_mixture.documents, map(tuple, sampled_rows))


def test_input_without_tokens_yields_empty_mixture(spark):
    docs_df = documents(
        spark, [(1, None, "web", "en", "big"), (2, " ", None, None, None)], SCHEMA
    )
    assert_rows_equal(build_mixture(docs_df, LEVELS, total_tokens=100).documents, [])


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="not negative"):
        MixtureLevel("lang", {"en": -1})
