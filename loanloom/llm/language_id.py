"""Language identification by cross-parsing entropy.

Each language is modelled as a suffix automaton that matches every substring of its training text. A
document is greedily parsed into the longest matching phrases. Encoding a phrase costs the log of the
training text's length, which makes phrase counts comparable across languages, and the language with
the lowest total cost is predicted.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    substring,
    xxhash64,
)

from loanloom.llm.arrays import byte_lengths, slice_by_size
from loanloom.llm.cross_parsing import PhraseAutomaton, count_phrases
from loanloom.llm.rows import column

UNDETERMINED = "und"

_CHUNK_BYTES = 4 * 2**20
# Fixed overhead of the raw-byte baseline: about two phrases, so a single rare word is not treated as an unknown language.
_SPELLING_BITS = 32


@dataclass(frozen=True)
class LanguageIdentifier:
    """The trained languages, in code-point order, and their automata. Created by ``fit_language_identifier``."""

    languages: list[str]
    automata: Broadcast

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang_pred``, ``score`` and ``bits_per_byte``, computed over the full text.

        The score is the language's posterior probability, where a text costing b bits has likelihood 2^-b.
        A baseline that encodes the text as raw bytes is also a candidate, so text in an unseen script scores
        near 0. Ties go to the first language. Null texts and texts without letters return ``und`` with a
        score of 0, as does every text if no language was trained.
        """
        languages = self.languages
        automata = self.automata

        def identify(texts: pa.Array) -> pa.Array:
            chunks = (
                texts[span] for span in slice_by_size(byte_lengths(texts), _CHUNK_BYTES)
            )
            return pa.concat_arrays(
                [
                    _identify_languages(chunk, languages, automata.value)
                    for chunk in chunks
                ]
            )

        predict_udf = arrow_udf(
            identify, "lang_pred string, score double, bits_per_byte double"
        )
        return predict_udf(make_valid_utf8(text.cast("string")))

    def recognises(self, text: Column) -> Column:
        """Return whether the score is at least the uniform probability over the languages and the raw-byte baseline.

        This holds whenever some language costs less than the baseline, however close the other languages are.
        """
        return self.predict(text)["score"] >= 1 / (len(self.languages) + 1)


def fit_language_identifier(
    labelled_df: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    passages: int = 256,
    passage_chars: int = 256,
    seed: int = 42,
    max_languages: int = 256,
) -> LanguageIdentifier:
    """Train each language on a bounded sample: up to ``passages`` texts, using ``passage_chars`` characters of each.

    Texts and passage offsets are sampled by a hash of the text. Rows with a null language or no letters
    are ignored. Every language's automaton is broadcast, so exceeding ``max_languages`` raises a
    ``ValueError`` rather than truncating the list.
    """
    valid_df = labelled_df.select(
        column(language_column).cast("string").alias("language"),
        column(text_column).cast("string").alias("text"),
    ).filter(col("language").isNotNull() & col("text").rlike(r"\p{L}"))
    text_hash = xxhash64(lit(seed), "text")
    start = 1 + pmod(text_hash, greatest(F.length("text") - passage_chars + 1, lit(1)))
    passage = struct(
        text_hash.alias("draw"),
        substring("text", start.cast("int"), passage_chars).alias("text"),
    )
    # Hash texts into buckets and keep one per bucket, so a language's rows are never shuffled to a single task.
    bucket = pmod(xxhash64(text_hash), lit(passages))
    sample_df = valid_df.groupBy("language", bucket).agg(F.min(passage)["text"])

    texts_by_language: dict[str, list[str]] = {}
    for language, _, text in sorted(sample_df.take(max_languages * passages + 1)):
        texts_by_language.setdefault(language, []).append(text)
    if len(texts_by_language) > max_languages:
        raise ValueError(
            f"{language_column} names more than {max_languages} languages."
        )
    # Use plain tuples so executors can deserialize the automata without this package installed.
    automata = [
        tuple(PhraseAutomaton.of(" ".join(texts)))
        for texts in texts_by_language.values()
    ]
    return LanguageIdentifier(
        list(texts_by_language),
        labelled_df.sparkSession.sparkContext.broadcast(automata),
    )


def _identify_languages(
    texts: pa.Array, languages: list[str], automata: list[tuple]
) -> pa.StructArray:
    has_letter = (
        pc.match_substring_regex(texts, r"\p{L}")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    is_classifiable = has_letter & bool(languages)
    # A phrase is encoded as either an offset into the training text or one of 256 literal bytes.
    phrase_bits = np.log2([length + 256 for *_, length in automata])
    costs = (
        count_phrases(texts, automata) * phrase_bits
        if languages
        else np.zeros((len(texts), 1))
    )
    min_costs = costs.min(axis=1)
    language_indices = np.where(is_classifiable, costs.argmin(axis=1), len(languages))
    baseline_costs = 8.0 * byte_lengths(texts) + _SPELLING_BITS
    log_normalizer = np.logaddexp2.reduce(
        min_costs[:, None] - np.column_stack([costs, baseline_costs]), axis=1
    )
    fields = {
        "lang_pred": pa.array([*languages, UNDETERMINED]).take(language_indices),
        "score": pa.array(is_classifiable * np.exp2(-log_normalizer)),
        "bits_per_byte": pa.array(
            min_costs / np.maximum(byte_lengths(texts), 1), mask=~is_classifiable
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
