"""Perplexity scoring with a hierarchical Pitman-Yor bigram language model fitted by Gibbs sampling.

The model uses the Chinese restaurant process representation. Each context word has a restaurant whose
customers are the tokens that follow it. Each table sends one customer to a shared parent restaurant,
the root, which backs off to a uniform distribution over the vocabulary plus one unknown word.
Probabilities are averaged over several sampled seating arrangements.

A text is tokenized into words, with A to Z lowercased, plus an end-of-text token that also serves as
the context of the first word. Words and bigrams (pairs) are identified and partitioned by 64-bit
hashes, so a frequent word's restaurant is spread over all shards and causes no skew.
Nothing is pruned, and only a few totals per sweep are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loanloom.functions.frames import union_all
from loanloom.llm.arrays import combine_hashes, lengths_to_offsets, sum_by_group
from loanloom.llm.packets import (
    PACKET_SCHEMA,
    Inbox,
    Packet,
    packets_to_batch,
    scatter_to_shards,
    process_inboxes,
    lookup_sorted,
    filter_by_kind,
    pack,
    assign_shards,
    stage_with_totals,
    iter_shard_slices,
)
from loanloom.llm.rows import column, select_id_and_text
from loanloom.llm.seating import PitmanYorPrior
from loanloom.llm.staging import Scratch, stage
from loanloom.llm.words import (
    BLOCK_BYTES,
    Words,
    build_request_packets,
    compute_shard_count,
    iter_text_blocks,
    apply_responses,
    build_word_blocks,
)

_NO_KEYS = np.empty(0, np.uint64)
_NO_COUNTS = np.empty(0, np.int64)


class RootSeating(NamedTuple):
    customers: int
    tables: int


class _Pairs(NamedTuple):
    """Distinct bigrams, as indices into the sorted ``words``. ``dishes`` holds the word after each context."""

    words: np.ndarray
    contexts: np.ndarray
    dishes: np.ndarray

    def keys(self) -> np.ndarray:
        return combine_hashes([self.words[self.contexts], self.words[self.dishes]])

    def subset(self, selection: np.ndarray) -> "_Pairs":
        word_indices, inverse = np.unique(
            np.append(self.contexts[selection], self.dishes[selection]),
            return_inverse=True,
        )
        return _Pairs(self.words[word_indices], *np.split(inverse, 2))

    def by_word(self, values: np.ndarray) -> list[np.ndarray]:
        """Return two sums of ``values``: one grouped by context word and one by next word."""
        return [
            sum_by_group(word_indices, values, len(self.words))
            for word_indices in (self.contexts, self.dishes)
        ]


@dataclass(frozen=True)
class LanguageModel:
    """Counts and sampled seating arrangements, staged in shared storage. Created by ``fit_language_model``."""

    table: DataFrame
    predictor: "_Predictor"
    block_bytes: int

    @property
    def train_tokens(self) -> int:
        return self.predictor.train_tokens

    def score(
        self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Score every row of ``documents``, including duplicates and rows with a null id.

        The result has the id column plus ``n_tokens``; ``n_known``, the number of tokens seen in
        training; ``score``, the log10 probability of the whole text; per-token ``perplexity``; and
        ``base_score``, the log10 probability under a unigram baseline with add-half smoothing. A null or
        empty text consists of just the end-of-text token.
        """
        predictor = self.predictor
        with Scratch("perplexity-work") as scratch:
            blocks = scratch.stage(
                build_word_blocks(
                    select_id_and_text(documents, id_column, text_column),
                    self.block_bytes,
                )
            )
            responses = scratch.stage(
                process_inboxes(
                    predictor.answer,
                    self.table,
                    build_request_packets(blocks, predictor.questions),
                )
            )
            score_schema = (
                "n_tokens long, n_known long, base_score double, score double"
            )
            scores = stage(
                apply_responses(blocks, responses, predictor.score, score_schema),
                "perplexity",
            )
        perplexity = F.pow(10, -col("score") / col("n_tokens"))
        return scores.withColumn("perplexity", perplexity).withColumnRenamed(
            "id", id_column
        )


def fit_language_model(
    documents: DataFrame,
    text_column: str = "text",
    contexts: PitmanYorPrior = PitmanYorPrior(discount=0.85, strength=10.0),
    root: PitmanYorPrior = PitmanYorPrior(discount=0.7, strength=10.0),
    burn_in: int = 5,
    samples: int = 4,
    seed: int = 42,
    block_bytes: int = BLOCK_BYTES,
) -> LanguageModel:
    """Fit the model on all tokens, discarding ``burn_in`` Gibbs sweeps and keeping the next ``samples``.

    Rows are not deduplicated. On empty input, the vocabulary holds only the unknown word. The result
    is determined by the texts and arguments, regardless of row order, cluster layout or task retries.
    """
    if burn_in < 1 or samples < 1:
        raise ValueError("At least one sweep must be left out and one kept.")
    texts = documents.select(column(text_column).cast("string").alias("text"))
    shards = compute_shard_count(texts, block_bytes)

    with Scratch("seating") as scratch:
        partial_counts = texts.mapInArrow(
            partial(_count_pairs, shards, block_bytes), PACKET_SCHEMA
        )
        merged = process_inboxes(partial(_merge_pairs, shards), partial_counts)
        counts, num_tokens, num_singletons = stage_with_totals(
            scratch, merged, "tokens", "single pairs"
        )
        merged = process_inboxes(_merge_words, filter_by_kind(counts, "word counts"))
        vocabulary, vocab_size = stage_with_totals(scratch, merged, "words")

        sampler = _Sampler(
            contexts, root, shards, int(vocab_size), int(num_singletons), seed
        )
        pairs, words, seatings = _run_sweeps(
            sampler, counts, vocabulary, burn_in, samples, scratch
        )
        parts = [
            filter_by_kind(counts, "single pairs"),
            filter_by_kind(pairs, "repeated pairs"),
            filter_by_kind(words, "words"),
        ]
        table = stage(union_all(parts), "language-model")
    return LanguageModel(
        table,
        _Predictor(contexts, root, shards, int(vocab_size), int(num_tokens), seatings),
        block_bytes,
    )


def _extract_pairs(words: Words) -> tuple[_Pairs, np.ndarray]:
    """Return a block's distinct bigrams and each token's bigram index. The end-of-text token has key 0."""
    tokens = np.insert(words.codes + 1, lengths_to_offsets(words.lengths)[1:], 0)
    keys = np.insert(words.keys, 0, 0)
    pair_codes, pair_indices = np.unique(
        np.roll(tokens, 1) * len(keys) + tokens, return_inverse=True
    )
    return _Pairs(keys, *np.divmod(pair_codes, len(keys))), pair_indices


def _count_pairs(
    shards: int, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_blocks(batches, block_bytes):
        pairs, pair_indices = _extract_pairs(Words.of(batch["text"]))
        counts, shard_ids = np.bincount(pair_indices), assign_shards(
            pairs.keys(), shards
        )
        order = np.argsort(shard_ids, kind="stable")
        yield packets_to_batch(
            Packet(
                shard,
                "pair counts",
                0,
                pack(*pairs.subset(order[span]), counts[order[span]]),
            )
            for shard, span in iter_shard_slices(shard_ids[order])
        )


def _merge_pairs(shards: int, inbox: Inbox) -> Iterator[Packet]:
    """Aggregate a shard's bigram counts. Singletons always have one table, so they are excluded from sampling."""
    shard = inbox.address
    parts = [
        (_Pairs(*arrays), counts) for _, (*arrays, counts) in inbox.each("pair counts")
    ]
    words, inverse = np.unique(
        np.concatenate([part.words for part, _ in parts]), return_inverse=True
    )
    index_maps = np.split(
        inverse, lengths_to_offsets([len(part.words) for part, _ in parts])[1:-1]
    )
    codes = [
        index_map[part.contexts] * len(words) + index_map[part.dishes]
        for index_map, (part, _) in zip(index_maps, parts)
    ]
    codes, inverse = np.unique(np.concatenate(codes), return_inverse=True)
    counts = sum_by_group(
        inverse, np.concatenate([counts for _, counts in parts]), len(codes)
    )
    pairs = _Pairs(words, *np.divmod(codes, len(words)))
    is_singleton = counts == 1

    yield Packet(shard, "tokens", shard, amount=float(counts.sum()))
    yield Packet(
        shard,
        "single pairs",
        shard,
        pack(np.sort(pairs.keys()[is_singleton])),
        amount=float(is_singleton.sum()),
    )
    yield Packet(
        shard,
        "repeated pairs",
        shard,
        pack(
            *pairs.subset(~is_singleton),
            counts[~is_singleton],
            0 * counts[~is_singleton]
        ),
    )
    yield from scatter_to_shards(
        "word counts",
        shard,
        shards,
        words,
        pairs.by_word(counts)[0],
        *pairs.by_word(is_singleton)
    )


def _merge_words(inbox: Inbox) -> Iterator[Packet]:
    """Aggregate a shard's words: key, count, and singleton bigram table counts as context and as next word."""
    keys, *columns = inbox.joined("word counts")
    keys, inverse = np.unique(keys, return_inverse=True)
    data = pack(keys, *(sum_by_group(inverse, values, len(keys)) for values in columns))
    yield Packet(inbox.address, "words", inbox.address, data, amount=len(keys))


def _run_sweeps(
    sampler: "_Sampler",
    pairs: DataFrame,
    words: DataFrame,
    burn_in: int,
    samples: int,
    scratch: Scratch,
) -> tuple[DataFrame, DataFrame, list[RootSeating]]:
    """Run the Gibbs sampler.

    Each sweep resamples the context table counts given the root distribution, then the root table
    counts, and then the root distribution itself.
    """
    rng = np.random.default_rng(sampler.seed)
    root_aux = sampler.root.draw_appetite(sampler.distinct, rng)
    weights = pairs.limit(0)
    weight_sum = None
    seatings = []
    stale_stages = []

    for sweep in range(burn_in + samples):
        keep_sample = sweep >= burn_in
        repeated_pairs = filter_by_kind(pairs, "repeated pairs")
        step_output = process_inboxes(
            partial(sampler.seat_contexts, sweep, keep_sample, weight_sum),
            repeated_pairs,
            weights,
        )
        pairs, repeated_tables = stage_with_totals(
            scratch, step_output, "repeated pairs"
        )
        tables = filter_by_kind(pairs, "tables")
        customers = sampler.single_pairs + int(repeated_tables)

        if weight_sum:
            root_aux = sampler.root.rescale_appetite(
                root_aux, weight_sum, customers, rng
            )
        step_output = process_inboxes(
            partial(sampler.seat_root, sweep, keep_sample, root_aux),
            filter_by_kind(words, "words"),
            tables,
        )
        words, root_tables = stage_with_totals(scratch, step_output, "root tables")
        scratch.discard(*stale_stages)
        if keep_sample:
            seatings.append(RootSeating(customers, int(root_tables)))

        if len(seatings) < samples:
            root_aux = sampler.root.draw_appetite(root_tables, rng)
            step_output = process_inboxes(
                partial(sampler.draw_weights, sweep, root_aux),
                filter_by_kind(words, "words"),
                tables,
            )
            weights, weight_sum = stage_with_totals(scratch, step_output, "weight sum")
            (unknown_weight,) = sampler.root.draw_dish_weights(
                np.zeros(1), np.zeros(1), sampler.demand(root_aux), rng
            )
            weight_sum = weight_sum + unknown_weight
            stale_stages = [pairs, words, weights]
    return pairs, words, seatings


@dataclass(frozen=True)
class _Sampler:
    """The per-shard steps of a Gibbs sweep. Random draws depend only on the seed, sweep, step and shard."""

    contexts: PitmanYorPrior
    root: PitmanYorPrior
    shards: int
    distinct: int
    single_pairs: int
    seed: int

    def seat_contexts(
        self, sweep: int, keep_sample: bool, weight_sum: float | None, inbox: Inbox
    ) -> Iterator[Packet]:
        """Resample the table counts of repeated bigrams. The first sweep initializes them from the prior's power law."""
        shard = inbox.address
        *arrays, counts, table_sums = inbox.joined("repeated pairs")
        pairs = _Pairs(*arrays)
        if "weights" in inbox:
            context_aux, weights = inbox.joined("weights")
            scaled_base_probs = (
                context_aux[pairs.contexts].astype(float)
                * weights[pairs.dishes]
                / weight_sum
            )
            tables = self.contexts.draw_tables(
                counts, scaled_base_probs, self._random(sweep, 0, shard)
            )
        else:
            tables = np.rint(counts**self.contexts.discount).astype(np.int64)
        state = pack(*pairs, counts, table_sums + keep_sample * tables)
        yield Packet(shard, "repeated pairs", shard, state, amount=float(tables.sum()))
        yield from scatter_to_shards(
            "tables", shard, self.shards, pairs.words, *pairs.by_word(tables)
        )

    def seat_root(
        self, sweep: int, keep_sample: bool, root_aux: float, inbox: Inbox
    ) -> Iterator[Packet]:
        """Resample the root table counts.

        Each retained sweep appends three per-word columns: context tables, root customers and root tables.
        """
        shard = inbox.address
        keys, counts, singletons_as_context, singletons_as_next, *previous_seatings = (
            inbox.joined("words")
        )
        received_keys, tables_as_context, tables_as_next = inbox.joined("tables") or (
            _NO_KEYS,
            _NO_COUNTS,
            _NO_COUNTS,
        )
        word_indices = np.searchsorted(keys, received_keys)
        context_tables = singletons_as_context + sum_by_group(
            word_indices, tables_as_context, len(keys)
        )
        customers = singletons_as_next + sum_by_group(
            word_indices, tables_as_next, len(keys)
        )
        scaled_base_probs = np.full(len(keys), self.demand(root_aux))
        tables = self.root.draw_tables(
            customers, scaled_base_probs, self._random(sweep, 1, shard)
        )

        # The first three columns come from the last burn-in sweep.
        seatings = [
            *(previous_seatings if keep_sample else []),
            context_tables,
            customers,
            tables,
        ]
        yield Packet(
            shard,
            "words",
            shard,
            pack(keys, counts, singletons_as_context, singletons_as_next, *seatings),
        )
        yield Packet(shard, "root tables", shard, amount=float(tables.sum()))

    def draw_weights(
        self, sweep: int, root_aux: float, inbox: Inbox
    ) -> Iterator[Packet]:
        """Sample each word's auxiliary variable and root weight, and send them to the bigram shards that use it."""
        shard = inbox.address
        rng = self._random(sweep, 2, inbox.address)
        keys, *_, context_tables, customers, tables = inbox.joined("words")
        context_aux = self.contexts.draw_appetite(context_tables, rng).astype(
            np.float32
        )
        weights = self.root.draw_dish_weights(
            customers, tables, self.demand(root_aux), rng
        ).astype(np.float32)
        yield Packet(shard, "weight sum", shard, amount=weights.sum(dtype=float))
        for sender, (query_keys, *_) in inbox.each("tables"):
            yield Packet(
                sender,
                "weights",
                shard,
                pack(*lookup_sorted(keys, [context_aux, weights], query_keys)),
            )

    def demand(self, root_aux: float) -> float:
        return root_aux / (self.distinct + 1)

    def _random(self, sweep: int, step: int, shard: int) -> np.random.Generator:
        return np.random.default_rng(
            np.random.SeedSequence(self.seed, spawn_key=(sweep, step, shard))
        )


@dataclass(frozen=True)
class _Predictor:
    """Scores each block of texts by looking up its distinct words and bigrams in the model shards."""

    contexts: PitmanYorPrior
    root: PitmanYorPrior
    shards: int
    distinct: int
    train_tokens: int
    seatings: list[RootSeating]

    def questions(self, block_id: int, words: Words) -> Iterator[Packet]:
        pairs, _ = _extract_pairs(words)
        yield from scatter_to_shards("which words", block_id, self.shards, pairs.words)
        yield from scatter_to_shards(
            "which pairs", block_id, self.shards, np.sort(pairs.keys())
        )

    def answer(self, inbox: Inbox) -> Iterator[Packet]:
        num_sample_columns = 3 * len(self.seatings)
        keys, counts, *other_columns = inbox.joined("words") or [
            _NO_KEYS,
            _NO_COUNTS,
            *[_NO_COUNTS] * num_sample_columns,
        ]
        for block_id, (query_keys,) in inbox.each("which words"):
            yield Packet(
                block_id,
                "words",
                inbox.address,
                pack(
                    *lookup_sorted(
                        keys, [counts, *other_columns[-num_sample_columns:]], query_keys
                    )
                ),
            )

        keys, *columns = self._all_pairs(inbox)
        for block_id, (query_keys,) in inbox.each("which pairs"):
            yield Packet(
                block_id,
                "pairs",
                inbox.address,
                pack(*lookup_sorted(keys, columns, query_keys)),
            )

    def score(self, words: Words, inbox: Inbox) -> dict:
        pairs, pair_indices = _extract_pairs(words)
        counts, *sample_columns = inbox.joined("words")
        customers, table_sums = inbox.joined("pairs")
        samples = len(self.seatings)

        mass = np.empty(len(customers))
        mass[np.argsort(pairs.keys())] = (
            customers - self.contexts.discount * table_sums / samples
        )
        for seating, context_tables, root_customers, root_tables in zip(
            self.seatings, *(sample_columns[i::3] for i in range(3))
        ):
            uniform_mass = self.root.parent_mass(seating.tables) / (self.distinct + 1)
            root_probs = (
                root_customers - self.root.discount * root_tables + uniform_mass
            ) / (self.root.strength + seating.customers)
            mass += (
                self.contexts.parent_mass(context_tables)[pairs.contexts]
                * root_probs[pairs.dishes]
                / samples
            )
        bigram_probs = mass / (self.contexts.strength + counts[pairs.contexts])
        unigram_probs = (counts + 0.5) / (self.train_tokens + 0.5 * (self.distinct + 1))

        starts = lengths_to_offsets(words.lengths + 1)[:-1]
        pair_metrics = {
            "n_known": np.minimum(counts, 1)[pairs.dishes],
            "base_score": np.log10(unigram_probs)[pairs.dishes],
            "score": np.log10(bigram_probs),
        }
        sums = {
            name: np.add.reduceat(values[pair_indices], starts)
            for name, values in pair_metrics.items()
        }
        return {"n_tokens": words.lengths + 1, **sums}

    def _all_pairs(self, inbox: Inbox) -> list[np.ndarray]:
        """Return a shard's sorted bigram keys, customer counts, and table counts summed over the retained sweeps."""
        if "single pairs" not in inbox:
            return [_NO_KEYS, _NO_COUNTS, _NO_COUNTS]
        (singleton_keys,), (*arrays, counts, tables) = inbox.joined(
            "single pairs"
        ), inbox.joined("repeated pairs")
        ones = np.ones(len(singleton_keys), np.int64)
        keys = np.append(singleton_keys, _Pairs(*arrays).keys())
        order = np.argsort(keys)
        return [
            keys[order],
            np.append(ones, counts)[order],
            np.append(ones * len(self.seatings), tables)[order],
        ]
