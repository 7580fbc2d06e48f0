import os
import random
import struct
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from loanloom.llm.bpe import BytePairCodec
from loanloom.llm.queries import TOKENIZER_FILE, load_byte_pair_codec
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows_equal, get_executed_plan, settings


@pytest.fixture(scope="module")
def codec(spark):
    return load_byte_pair_codec(spark)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))


def generate_edge_case_texts() -> list[str | None]:
    rng = random.Random(14)
    fragments = [
        "it",
        "'s",
        "'S",
        "'",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
        "\x85",
        "\x1c",
        "　",
        "᠎",
        "12",
        "²",
    ]
    fragments += [
        "é",
        "é",
        "日本",
        "😀",
        "!",
        ".",
        "<|endoftext|>",
        "<|end",
        "\U00011f04",
        "͸",
    ]
    chars = [
        chr(code_point)
        for code_point in rng.sample(range(0xE000, 0x32000), 1_500) + list(range(0x900))
    ]
    return [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(1_500)),
        *(f"a{char}'s {char}{char}1 {char}!  {char}" for char in chars),
        *[generate_text(rng, 40_000), "a" * 20_000, " " * 5_000 + "x"],
    ]


def test_encode_matches_reference_tokenizer_and_round_trips(spark, codec, library):
    rows = [
        *enumerate(generate_edge_case_texts()),
        (3, "x"),
        (3, "other"),
        (None, "no id"),
    ]
    expected_ids = [
        library.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    encoded_df = codec.encode(documents(spark, rows), block_words=9_000)
    assert_rows_equal(
        encoded_df,
        [
            (key, ids, struct.pack(f"<{len(ids)}I", *ids))
            for (key, _), ids in zip(rows, expected_ids)
        ],
    )
    assert_rows_equal(
        codec.decode(encoded_df.drop("packed_ids")),
        [(key, text or "") for key, text in rows],
    )


def test_decode_matches_reference_tokenizer_without_shuffle(spark, codec, library):
    rng = random.Random(15)
    id_lists = [
        rng.choices([*range(260), 50_256, 60_000], k=rng.randrange(70))
        for _ in range(300)
    ]
    df = documents(
        spark,
        [*enumerate(id_lists), (None, None), (-1, [None, 64])],
        "doc_id bigint, token_ids array<int>",
    )
    expected = [
        (key, "extra", library.decode(ids, skip_special_tokens=False))
        for key, ids in enumerate(id_lists)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        decoded_df = codec.decode(df).select("doc_id", "row", "text")
        assert_rows_equal(
            decoded_df, [*expected, (None, "extra", ""), (-1, "extra", "a")]
        )
    assert "hashpartitioning" not in get_executed_plan(decoded_df)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no words"]
)
def test_empty_input_produces_no_token_ids(spark, codec, rows):
    assert_rows_equal(
        codec.decode(codec.encode(documents(spark, rows))),
        [(key, b"", "") for key, _ in rows],
    )


def test_load_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        BytePairCodec.load(
            spark, Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
