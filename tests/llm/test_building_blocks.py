from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from loanloom.functions.frames import create_local_df
from loanloom.llm.arrays import byte_lengths, rebatch
from loanloom.llm.components import find_connected_components
from loanloom.llm.packets import pack, unpack
from loanloom.llm.staging import Scratch, stage
from loanloom.llm.words import Words
from tests.llm.support import EDGE_CASE_TEXTS, split_words
from tests.support import assert_rows_equal


@given(
    st.lists(
        arrays(st.sampled_from(["u8", "i8", "i4", "u1", "f4"]), st.integers(0, 40)),
        min_size=1,
    )
)
def test_pack_unpack_round_trips(originals):
    for unpacked, original in zip(unpack(pack(*originals)), originals, strict=True):
        np.testing.assert_array_equal(unpacked, original)


@given(st.lists(st.sampled_from(EDGE_CASE_TEXTS) | st.text("aAbÄ \n\t"), min_size=1))
def test_word_keys_match_iff_lowercased_words_match(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.lengths.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(words.codes.tolist(), expected, strict=True)))
        == len(set(expected))
        == len(words.keys)
    )


@given(st.lists(st.lists(st.text("x", max_size=90), max_size=30)), st.integers(1, 400))
def test_rebatch_preserves_rows_and_order_within_size_limit(batches, limit):
    input_batches = (
        pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in batches
    )
    actual = [
        batch["text"].to_pylist()
        for batch in rebatch(input_batches, lambda b: byte_lengths(b["text"]), limit)
    ]
    assert sum(actual, []) == sum(batches, [])
    assert all(len("".join(texts[:-1])) <= 1.1 * limit for texts in actual)


def test_long_path_and_star_graph_each_form_one_component(spark):
    path = np.random.default_rng(1).permutation(60).tolist()
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (7, 7),
        (500, 500),
    ]
    with Scratch("components") as scratch:
        components_df = find_connected_components(
            create_local_df(spark, edges, "node long, parent long"), scratch
        )
        assert_rows_equal(
            components_df,
            [
                *((node, 0) for node in range(1, 60)),
                *((node, 100) for node in (*range(101, 400), 999)),
            ],
        )


def test_scratch_tables_are_deleted_on_exit_and_staged_tables_remain(spark):
    with Scratch("test") as scratch:
        scratch_df = scratch.stage(spark.range(5))
        staged_df = stage(scratch_df, "test")
        scratch_files = scratch_df.inputFiles()
    assert scratch_files and not any(
        Path(urlparse(file).path).exists() for file in scratch_files
    )
    assert_rows_equal(staged_df, zip(range(5)))
