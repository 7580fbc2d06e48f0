"""Tests for language identification and quality classification on synthetic languages and junk text."""

import random
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from loanloom.functions.frames import create_local_df
from loanloom.llm.cross_parsing import WINDOW_BYTES, PhraseAutomaton, count_phrases
from loanloom.llm.language_id import fit_language_identifier
from loanloom.llm.quality import fit_quality_classifier, compute_term_vectors
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows_equal, collect_rows

SYLLABLES_BY_LANGUAGE = {
    "aa": "ka lo mi ne su",
    "bb": "ka lo mi nu se",
    "cc": "schö ßä zü ka",
    "dd": "да не ли ко",
}
LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def apply_to_texts(spark, column_fn, texts: list) -> list:
    df = documents(spark, enumerate(texts)).select("doc_id", column_fn(col("text")))
    return [result for _, result in sorted(collect_rows(df))]


def count_phrases_greedy(text: bytes, reference: bytes) -> int:
    num_phrases = start = 0
    while start < len(text):
        length = 1
        while (
            start + length < len(text) and text[start : start + length + 1] in reference
        ):
            length += 1
        num_phrases = num_phrases + 1
        start = start + length
    return num_phrases


@given(
    st.text("abé ", min_size=1),
    st.lists(st.text("abcÉ ,"), min_size=1, max_size=4),
    st.sampled_from([1, 300]),
)
def test_phrase_counts_match_greedy_substring_search(reference, texts, repeats):
    def normalize(text: str) -> bytes:
        return " ".join(["", *text.lower().replace(",", " ").split(), ""]).encode()

    texts = [text * repeats for text in texts]
    windows_per_text = (
        map(bytes, batched(normalize(text), WINDOW_BYTES)) for text in texts
    )
    expected = [
        sum(count_phrases_greedy(window, normalize(reference)) for window in windows)
        for windows in windows_per_text
    ]
    assert (
        count_phrases(pa.array(texts), [PhraseAutomaton.of(reference)])[:, 0].tolist()
        == expected
    )


def test_identifies_held_out_languages_despite_class_imbalance(spark):
    rng = random.Random(10)
    train_langs = ["aa"] * 300 + ["bb"] * 30 + ["cc", "dd"] * 4
    rows = [
        (0, generate_text(rng, 80, SYLLABLES_BY_LANGUAGE[lang]), lang)
        for lang in train_langs
    ]
    rows += [
        *[rows[0]] * 200,
        (None, None, "ee"),
        (1, "123", "ee"),
        (2, "ka ka ka", None),
        (3, "q", "ff"),
    ]
    identifier = fit_language_identifier(documents(spark, rows, LABELLED_SCHEMA))
    assert identifier.languages == [*SYLLABLES_BY_LANGUAGE, "ff"]

    expected_langs = rng.choices(list(SYLLABLES_BY_LANGUAGE), k=200)
    texts = [
        generate_text(rng, 25, SYLLABLES_BY_LANGUAGE[lang]).upper()
        for lang in expected_langs
    ]
    mixed_text = (
        generate_text(rng, 2_000, SYLLABLES_BY_LANGUAGE["aa"])
        + " "
        + generate_text(rng, 100_000, SYLLABLES_BY_LANGUAGE["cc"])
    )
    predictions = apply_to_texts(
        spark, identifier.predict, [*texts, mixed_text, None, "", "12 3! 😀"]
    )
    assert [pred["lang_pred"] for pred in predictions] == [
        *expected_langs,
        "cc",
        "und",
        "und",
        "und",
    ]
    assert all(0.5 < pred["score"] <= 1 for pred in predictions[:-3]) and {
        pred["score"] for pred in predictions[-3:]
    } == {0}


def test_identical_languages_tie_and_empty_training_set_predicts_undetermined(spark):
    tied_identifier = fit_language_identifier(
        documents(spark, [(1, "same", "b"), (2, "same", "a")], LABELLED_SCHEMA)
    )
    (prediction,) = apply_to_texts(spark, tied_identifier.predict, ["same"])
    assert (prediction["lang_pred"], prediction["score"]) == ("a", 0.5)
    empty_identifier = fit_language_identifier(documents(spark, [], LABELLED_SCHEMA))
    assert apply_to_texts(spark, empty_identifier.predict, ["word"]) == [
        {"lang_pred": "und", "score": 0, "bits_per_byte": None}
    ]
    assert apply_to_texts(spark, tied_identifier.predict, []) == []


def generate_labelled_texts(rng: random.Random, count: int) -> list[tuple[str, int]]:
    corruptions = [
        lambda words: [f"{word.upper()}!!" for word in words],
        lambda words: [f"{word} |" for word in words],
        lambda words: sorted(words[:4] * 20),
    ]
    texts = [generate_text(rng, rng.randint(30, 200)).split() for _ in range(count)]
    labels = rng.choices([0, 1, 1], k=count)
    return [
        (" ".join(words if label else rng.choice(corruptions)(words)), label)
        for words, label in zip(texts, labels)
    ]


def test_classifies_held_out_junk_and_prose_using_full_text(spark):
    texts, labels = zip(*generate_labelled_texts(random.Random(11), 300))
    rows = [*enumerate(texts), (0, texts[0]), (400, None), (401, "x"), (None, "y")]
    label_rows = [
        *enumerate(labels),
        (1, labels[1]),
        (400, 1),
        (401, None),
        (401, 7),
        (999, 0),
        (None, 0),
    ]
    labels_df = create_local_df(spark, label_rows, "doc_id bigint, quality int")
    classifier = fit_quality_classifier(documents(spark, rows), labels_df)

    rng = random.Random(12)
    texts, labels = zip(
        *generate_labelled_texts(rng, 150),
        (generate_text(rng, 2_000) + " BUY!! NOW!!" * 50_000, 0),
    )
    assert [
        round(score) for score in apply_to_texts(spark, classifier.score, texts)
    ] == list(labels)


def test_quality_scores_match_brute_force_knn_vote(spark):
    rng = random.Random(13)
    rows = [
        (key, text, rng.randrange(2))
        for key, (text, _) in enumerate(generate_labelled_texts(rng, 300))
    ]
    df = documents(spark, rows, "doc_id bigint, text string, quality int")
    classifier = fit_quality_classifier(df, df, max_labelled=120)
    texts = [
        generate_text(rng, 60 - num_junk) + " KA!! lo |" * num_junk
        for num_junk in range(60)
    ] + EDGE_CASE_TEXTS[3:]
    projection, train_vectors, labels = classifier.voters.value
    assert len(train_vectors) == 120

    expected = []
    for latent in compute_term_vectors(pa.array(texts)) @ projection:
        cosines = train_vectors @ latent / np.linalg.norm(latent)
        nearest = np.argsort(-cosines)[: classifier.neighbours]
        expected.append(
            np.average(
                labels[nearest], weights=cosines[nearest] ** classifier.sharpness
            )
        )
    assert any(0 < score < 1 for score in expected)
    assert apply_to_texts(
        spark, classifier.score, texts + EDGE_CASE_TEXTS[:3]
    ) == pytest.approx([*expected, 0, 0, 0])


def test_knn_includes_tied_neighbours_and_defaults_to_half_without_labels(spark):
    duplicates_df = documents(spark, [(key, "same words") for key in range(20)])
    labels_df = create_local_df(
        spark, [(key, int(key < 5)) for key in range(20)], "doc_id bigint, quality int"
    )
    for train_labels_df, expected in ((labels_df, 0.25), (labels_df.limit(0), 0.5)):
        score_fn = fit_quality_classifier(
            duplicates_df, train_labels_df, neighbours=3
        ).score
        assert_rows_equal(
            zip(apply_to_texts(spark, score_fn, ["same words", None])),
            [(expected,), (0.0,)],
        )


def test_unseen_script_scores_near_zero_and_single_known_word_scores_high(spark):
    rng = random.Random(3)
    rows = [
        *((generate_text(rng, 40), "aa") for _ in range(40)),
        (generate_text(rng, 40, "bu gy wo"), "bb"),
    ]
    identifier = fit_language_identifier(
        documents(spark, rows, "text string, lang string")
    )
    texts = [
        "слово за словом " * 20,
        "日本語の文章" * 20,
        "kalo",
        generate_text(rng, 30),
    ]
    predictions = apply_to_texts(spark, identifier.predict, texts)
    assert [pred["score"] for pred in predictions] == pytest.approx(
        [0, 0, 1, 1], abs=1e-3
    )


def test_rejects_more_languages_than_broadcast_limit(spark):
    rng = random.Random(4)
    labelled_df = documents(
        spark,
        [(generate_text(rng, 9), f"l{key % 3}") for key in range(90)],
        "text string, lang string",
    )
    assert fit_language_identifier(
        labelled_df, passages=2, max_languages=3
    ).languages == ["l0", "l1", "l2"]
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_identifier(labelled_df, passages=2, max_languages=2)
