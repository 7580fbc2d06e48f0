import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from loanloom.llm.pitman_yor import fit_language_model
from loanloom.llm.seating import MAX_TABULATED_CUSTOMERS, PitmanYorPrior, log_stirling
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tests.support import assert_rows_equal, collect_rows, started_together

CONTEXTS = PitmanYorPrior(0.6, 1.5)
ROOT = PitmanYorPrior(0.4, 2.0)
FAST_FIT_PARAMS = {"contexts": CONTEXTS, "root": ROOT, "burn_in": 1, "samples": 2}


def tokens_of(text: str | None) -> list[bytes]:
    return [*split_words(text), b""]


def seating_probability(
    prior: PitmanYorPrior, customer_counts: list[int], table_counts: tuple[int, ...]
) -> float:
    """Return the Chinese restaurant process probability of the table counts, excluding the base distribution factor."""
    stirling = np.exp(log_stirling(prior.discount, max(customer_counts)))
    new_table_weight = math.prod(
        prior.parent_mass(n_tables) for n_tables in range(sum(table_counts))
    )
    normalizer = math.prod(
        prior.strength + n_customers for n_customers in range(sum(customer_counts))
    )
    return (
        new_table_weight
        / normalizer
        * math.prod(stirling[table_counts, customer_counts])
    )


def test_stirling_numbers_match_chinese_restaurant_process():
    probs = Counter({1: 1.0})
    for n_customers in range(1, 9):
        prev_probs, probs = probs, Counter()
        for n_tables, prob in prev_probs.items():
            new_table_prob = CONTEXTS.parent_mass(n_tables) / (
                CONTEXTS.strength + n_customers
            )
            probs.update(
                {
                    n_tables + 1: prob * new_table_prob,
                    n_tables: prob * (1 - new_table_prob),
                }
            )
    assert probs == pytest.approx(
        {
            n_tables: seating_probability(CONTEXTS, [9], (n_tables,))
            for n_tables in probs
        }
    )


@pytest.mark.parametrize("customers", [1, 2, 7, 300, MAX_TABULATED_CUSTOMERS + 400])
@pytest.mark.parametrize("demand", [0.01, 3.0, 400.0, 1e5])
def test_sampled_table_counts_have_expected_mean_and_std(customers, demand):
    table_counts = np.arange(customers + 1)
    log_weights = log_stirling(0.6, customers)[:, customers] + table_counts * np.log(
        0.6 * demand
    )
    probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    expected_mean = probs @ table_counts
    expected_std = math.sqrt(probs @ (table_counts - expected_mean) ** 2)

    samples = CONTEXTS.draw_tables(
        np.full(6_000, customers), np.full(6_000, demand), np.random.default_rng(2)
    )
    assert samples.mean() == pytest.approx(
        expected_mean, abs=0.15 * expected_std + 0.005
    )
    assert samples.std() == pytest.approx(expected_std, rel=0.08, abs=0.03)


def test_gibbs_sampler_matches_exact_posterior_mean():
    """Use two contexts that share a root distribution over two known tokens and one unknown token."""
    context_ids = np.array([0, 0, 1, 1])
    token_ids = np.array([0, 1, 0, 1])
    customer_counts = np.array([5, 2, 1, 4])
    posterior = Counter()
    for tables in product(*(range(1, count + 1) for count in customer_counts)):
        root_customers = [tables[0] + tables[2], tables[1] + tables[3]]
        context_prob = seating_probability(
            CONTEXTS, [5, 2], tables[:2]
        ) * seating_probability(CONTEXTS, [1, 4], tables[2:])
        for root_tables in product(*(range(1, count + 1) for count in root_customers)):
            posterior[tables + root_tables] = (
                context_prob
                * seating_probability(ROOT, root_customers, root_tables)
                / 3 ** sum(root_tables)
            )
    expected = np.average(list(posterior), axis=0, weights=list(posterior.values()))

    rng = np.random.default_rng(3)
    tables = customer_counts
    weights = np.ones(3)
    root_aux = 5.0
    samples = []
    for _ in range(4_000):
        context_aux = CONTEXTS.draw_appetite(np.bincount(context_ids, tables), rng)
        tables = CONTEXTS.draw_tables(
            customer_counts,
            context_aux[context_ids] * weights[token_ids] / weights.sum(),
            rng,
        )
        root_customers = np.bincount(token_ids, tables, 3).astype(int)
        root_aux = ROOT.rescale_appetite(
            root_aux, weights.sum(), root_customers.sum(), rng
        )
        root_tables = ROOT.draw_tables(root_customers, np.full(3, root_aux / 3), rng)
        root_aux = ROOT.draw_appetite(root_tables.sum(), rng)
        weights = ROOT.draw_dish_weights(root_customers, root_tables, root_aux / 3, rng)
        samples.append([*tables, *root_tables[:2]])
    assert np.mean(samples, axis=0) == pytest.approx(expected, abs=0.07)


def generate_markov_text(rng: random.Random, n_words: int) -> str:
    """Generate text from a Markov chain in which each word has three possible successors."""
    state = 0
    return " ".join(
        f"w{(state := (7 * state + rng.randrange(3)) % 40)}" for _ in range(n_words)
    )


TRAINING_TEXTS = [
    generate_markov_text(random.Random(seed), 150) for seed in range(60)
] + [*EDGE_CASE_TEXTS, "x " * 50_000] * 2
HELD_OUT_TEXTS = [
    generate_markov_text(random.Random(-1), 400),
    generate_text(random.Random(0), 30),
]
UNIQUE_BIGRAM_TEXTS = ["a b c a c", "B a d"]


@pytest.fixture(scope="module")
def scores(spark):
    """Look up a case's model and scores by ID. IDs are list indices; the first text is also scored with a null ID."""

    def fit_and_score(train_texts: list, eval_texts: list, **fit_params):
        model = fit_language_model(
            documents(spark, enumerate(train_texts)), **FAST_FIT_PARAMS, **fit_params
        )
        rows = collect_rows(
            model.score(
                documents(
                    spark,
                    [
                        *enumerate(eval_texts),
                        (None, eval_texts[0]),
                        (None, eval_texts[0]),
                    ],
                )
            )
        )
        assert len(rows) == len(eval_texts) + 2
        return model, {doc_id: metrics for doc_id, *metrics in rows}

    cases = {
        "corpus": lambda: fit_and_score(
            TRAINING_TEXTS, HELD_OUT_TEXTS + TRAINING_TEXTS, block_bytes=30_000
        ),
        "reversed": lambda: fit_and_score(
            TRAINING_TEXTS[::-1], HELD_OUT_TEXTS + TRAINING_TEXTS, block_bytes=30_000
        ),
        "no pair twice": lambda: fit_and_score(
            UNIQUE_BIGRAM_TEXTS, ["a b", "c d e", None]
        ),
        "nothing": lambda: fit_and_score([], ["a b", None]),
    }
    with started_together(cases) as futures:
        yield lambda name: futures[name].result()


def test_counts_and_base_scores_match_brute_force(scores):
    model, scores_by_id = scores("corpus")
    unigram_counts = Counter(
        token for text in TRAINING_TEXTS for token in tokens_of(text)
    )
    assert (
        model.train_tokens == unigram_counts.total()
        and scores_by_id[None] == scores_by_id[0]
    )
    for doc_id, tokens in enumerate(map(tokens_of, HELD_OUT_TEXTS + TRAINING_TEXTS)):
        expected_base_score = sum(
            math.log10(
                (unigram_counts[t] + 0.5)
                / (unigram_counts.total() + 0.5 * (len(unigram_counts) + 1))
            )
            for t in tokens
        )
        *deterministic_metrics, score, perplexity = scores_by_id[doc_id]
        assert deterministic_metrics == [
            len(tokens),
            sum(token in unigram_counts for token in tokens),
            pytest.approx(expected_base_score),
        ]
        assert score < 0 and perplexity == pytest.approx(10 ** (-score / len(tokens)))


def test_held_out_perplexity_is_close_to_markov_source_perplexity(scores):
    n_tokens, _, base_score, _, perplexity = scores("corpus")[1][0]
    assert 2.9 < perplexity < 3.6 < 40 < 10 ** (-base_score / n_tokens)


def test_scores_are_independent_of_training_row_order(scores):
    assert scores("corpus")[1] == scores("reversed")[1]


def test_predictions_are_averaged_over_posterior_samples(scores):
    """A bigram seen once has one table, so only root table counts vary; some assignment must reproduce the scores."""
    model, scores_by_id = scores("no pair twice")
    bigram_counts = Counter(
        bigram
        for text in UNIQUE_BIGRAM_TEXTS
        for bigram in pairwise([b"", *tokens_of(text)])
    )
    unigram_counts = Counter(token for _, token in bigram_counts)

    def predict_probability(
        context: bytes, token: bytes, root_tables: Counter
    ) -> float:
        root_weight = (
            unigram_counts[token]
            - ROOT.discount * root_tables[token]
            + ROOT.parent_mass(root_tables.total()) / (len(unigram_counts) + 1)
        )
        backoff_mass = (
            CONTEXTS.parent_mass(unigram_counts[context])
            * root_weight
            / (ROOT.strength + unigram_counts.total())
        )
        return (
            bigram_counts[context, token] * (1 - CONTEXTS.discount) + backoff_mass
        ) / (CONTEXTS.strength + unigram_counts[context])

    def score_text(text: str | None, samples: tuple[Counter, ...]) -> float:
        bigrams = pairwise([b"", *tokens_of(text)])
        return sum(
            math.log10(
                np.mean(
                    [
                        predict_probability(*bigram, root_tables)
                        for root_tables in samples
                    ]
                )
            )
            for bigram in bigrams
        )

    seatings = [
        Counter(dict(zip(unigram_counts, table_counts)))
        for table_counts in product(*(range(1, n + 1) for n in unigram_counts.values()))
    ]
    candidates = product(
        *(
            [s for s in seatings if s.total() == sample.tables]
            for sample in model.predictor.seatings
        )
    )
    actual = pytest.approx([scores_by_id[doc_id][3] for doc_id in range(3)], rel=1e-12)
    assert any(
        [score_text(text, samples) for text in ("a b", "c d e", None)] == actual
        for samples in candidates
    )


def test_empty_model_treats_all_tokens_as_unknown_and_handles_empty_input(
    spark, scores
):
    model, scores_by_id = scores("nothing")
    assert (model.train_tokens, scores_by_id[0], scores_by_id[1]) == (
        0,
        [3, 0, 0.0, 0.0, 1.0],
        [1, 0, 0.0, 0.0, 1.0],
    )
    assert_rows_equal(model.score(documents(spark, [])), [])
