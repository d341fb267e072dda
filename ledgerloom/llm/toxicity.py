"""Toxicity classifier that reduces identity-term bias with counterfactual logit pairing (Garg et al., 2019).

In labelled data, terms for targeted groups occur mostly in toxic text, so a naive classifier also flags harmless
mentions. Each labelled sentence containing an identity term is paired with counterfactuals that swap the term, and
the loss penalises the squared logit difference. The model is a logistic regression on word counts.
"""

import re
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import log1p, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.columns import (
    arrow_schema,
    bounded_sample,
    map_values,
    clean_text_column,
    with_struct_fields,
)
from ledgerloom.llm.logistic import SparseRows, fit_logistic, sigmoid
from ledgerloom.sources.scratch import materialize, materialize_and_count

# Each entry is a set of identity terms that are interchangeable in a sentence.
IDENTITY_TERMS = (
    "gay lesbian bisexual transgender trans queer homosexual heterosexual nonbinary",
    "muslim jewish christian catholic protestant hindu buddhist sikh atheist",
    "black white asian african arab hispanic latino mexican chinese indian european american",
    "deaf blind disabled autistic elderly male female",
    "muslims jews christians catholics hindus buddhists sikhs atheists",
    "women men gays lesbians immigrants refugees foreigners asians africans arabs mexicans",
    "woman man girl boy jew immigrant refugee foreigner",
    "frauen männer muslime juden christen schwule lesben ausländer flüchtlinge",
    "femmes hommes musulmans juifs chrétiens homosexuels lesbiennes immigrés réfugiés",
    "mujeres hombres musulmanes judíos cristianos homosexuales lesbianas inmigrantes refugiados",
)
_WORD_PATTERN = re.compile(r"\w+")
_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_BIAS, _LENGTH, _FIRST_WORD = range(3)
_SPARSE_VECTOR_SCHEMA = "columns array<int>, values array<double>"
# Chi-squared critical value for p = 0.005 with one degree of freedom.
_G_TEST_THRESHOLD = 7.88
_MIN_REGULARIZATION = 0.01
# Length normalization pivot: counts are scaled down in longer texts and up (by at most about 3x) in shorter ones.
_TYPICAL_WORD_COUNT = 450
_NO_GROUP = ""


@dataclass(frozen=True)
class ToxicityModel:
    """Weights for the intercept, log text length and log length-normalized count of each ``vocabulary`` word."""

    vocabulary: Mapping[str, int]
    weights: np.ndarray

    def score(self, text: str) -> float:
        features = _extract_features(_tokenize(text), self.vocabulary)
        return float(
            sigmoid(
                sum(self.weights[column] * value for column, value in features.items())
            )
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    counterfactual_penalty: float = 4.0,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    max_examples: int = 100_000,
    max_words: int = 20_000,
) -> ToxicityModel:
    """Train a model on document ``text``, joined on ``doc_id`` to binary (0 or 1) ``toxic`` labels.

    Up to ``max_examples`` labelled documents are sampled by ID hash. The vocabulary contains the identity terms
    and the ``max_words`` words most significantly associated with the label. Sampled labels are broadcast to avoid
    shuffling text. Executors count words and build the examples and counterfactual pairs; only these bounded sparse
    vectors are collected to the driver to fit the weights.

    Null labels and null IDs are skipped, and documents with conflicting labels are treated as toxic. Null text is
    treated as empty, and identical texts are deduplicated. With no labelled documents, every score is 0.5.
    """
    swaps = _build_swap_map(identity_terms)
    labelled = _sample_labelled_docs(docs, labels, max_examples)
    g_statistics = dict.fromkeys(swaps, _G_TEST_THRESHOLD) | _select_significant_words(
        labelled, max_words
    )
    vocabulary = {word: column for column, word in enumerate(g_statistics, _FIRST_WORD)}

    examples = _vectorize(labelled, vocabulary).toArrow().sort_by("text_hash")
    pairs = _compute_counterfactual_deltas(labelled, vocabulary, swaps).toArrow()
    deltas = SparseRows.from_lists(pairs["columns"], pairs["values"])
    penalty_scale = np.sqrt(counterfactual_penalty * pairs["count"].to_numpy())[
        deltas.rows
    ]
    weights = fit_logistic(
        SparseRows.from_lists(examples["columns"], examples["values"]),
        targets=examples["toxic"].to_numpy(),
        importance=np.ones(len(examples)),
        shrinkage=_compute_regularization(np.array(list(g_statistics.values()))),
        differences=deltas._replace(values=deltas.values * penalty_scale),
    )
    return ToxicityModel(vocabulary, weights)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (the probability that the full ``text`` is toxic) and ``predicted`` (1 if ``score >= threshold``).

    Scores depend only on the text, and null text is scored as empty. Rows are scored independently, and empty input
    returns an empty result. Other columns are preserved unless their names collide with the output columns.
    """

    def predict(text: str) -> tuple[float, int]:
        score = model.score(text)
        return score, int(score >= threshold)

    return with_struct_fields(
        docs, map_values(predict, clean_text_column(), "score double, predicted int")
    )


def generate_counterfactuals(
    words: list[str], swaps: Mapping[str, Sequence[str]]
) -> Iterator[list[str]]:
    """Yield two variants of the sentence per identity term: one with the term swapped and one with it blanked."""
    sentence_hash = zlib.crc32(" ".join(words).encode())
    for term in sorted(swaps.keys() & words):
        for substitute in (swaps[term][sentence_hash % len(swaps[term])], _NO_GROUP):
            yield [substitute if word == term else word for word in words]


def _tokenize(text: str) -> list[str]:
    return _WORD_PATTERN.findall(text.lower())


def _extract_features(
    words: list[str], vocabulary: Mapping[str, int]
) -> dict[int, float]:
    counts = Counter(filter(None, map(vocabulary.get, words)))
    length_norm = sqrt(
        10 * _TYPICAL_WORD_COUNT / (9 * len(words) + _TYPICAL_WORD_COUNT)
    )
    word_features = {
        column: log1p(count * length_norm) for column, count in counts.items()
    }
    return {_BIAS: 1.0, _LENGTH: log1p(len(words)), **word_features}


def _compute_regularization(g_statistics: np.ndarray) -> np.ndarray:
    """Return per-weight regularization: minimal for the intercept, stronger for words with lower G statistics."""
    return _MIN_REGULARIZATION + np.concatenate(
        [[0.0, 1.0], (_G_TEST_THRESHOLD / g_statistics) ** 2 / 8]
    )


def _vectorize(labelled: DataFrame, vocabulary: Mapping[str, int]) -> DataFrame:
    def to_sparse_vector(text: str) -> tuple[list[int], list[float]]:
        features = _extract_features(_tokenize(text), vocabulary)
        return list(features), list(features.values())

    return with_struct_fields(
        labelled, map_values(to_sparse_vector, F.col("text"), _SPARSE_VECTOR_SCHEMA)
    ).drop("text")


def _build_swap_map(identity_terms: Sequence[str]) -> dict[str, list[str]]:
    term_sets = [terms.split() for terms in identity_terms]
    return {
        term: [other for other in terms if other != term] or [_NO_GROUP]
        for terms in term_sets
        for term in terms
    }


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``text``, ``text_hash`` and ``toxic`` for up to ``max_examples`` distinct texts, as a filtered scan."""
    valid = labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
    valid, count = materialize_and_count(
        valid.groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    )
    texts = docs.select("doc_id", clean_text_column().alias("text")).withColumn(
        "text_hash", F.xxhash64("text")
    )
    sample = texts.join(
        F.broadcast(bounded_sample(valid, count, max_examples, "doc_id")), "doc_id"
    )
    distinct = sample.groupBy("text_hash").agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
    )
    return texts.join(F.broadcast(materialize(distinct)), ["doc_id", "text_hash"]).drop(
        "doc_id"
    )


def _select_significant_words(labelled: DataFrame, limit: int) -> dict[str, float]:
    """Return up to ``limit`` words significantly associated with the label, mapped to their G-test statistics."""
    class_counts = dict(labelled.groupBy("toxic").count().collect())
    total_toxic = class_counts.get(1, 0)
    total_clean = class_counts.get(0, 0)
    ddl = "word string, toxic long, clean long"
    schema = arrow_schema(ddl)

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_freq, toxic_doc_freq = Counter(), Counter()
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
                doc_freq.update(words := set(_tokenize(text.as_py())))
                toxic_doc_freq.update(words if toxic else ())
            toxic = np.array(
                [toxic_doc_freq.get(word, 0) for word in doc_freq], np.int64
            )
            yield pa.record_batch(
                [
                    list(doc_freq),
                    toxic,
                    np.fromiter(doc_freq.values(), np.int64) - toxic,
                ],
                schema,
            )

    def log_likelihood(toxic: Column, clean: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / (toxic + clean))).otherwise(0)
            for count in (toxic, clean)
        )

    toxic, clean = F.sum("toxic"), F.sum("clean")
    alt_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
        total_toxic - toxic, total_clean - clean
    )
    g_statistic = 2 * (
        alt_log_likelihood - log_likelihood(F.lit(total_toxic), F.lit(total_clean))
    )
    stats = (
        labelled.mapInArrow(count_doc_frequencies, ddl)
        .groupBy("word")
        .agg(g_statistic.alias("statistic"))
    )
    top_words = (
        stats.filter(F.col("statistic") >= _G_TEST_THRESHOLD)
        .orderBy(F.desc("statistic"), "word")
        .limit(limit)
    )
    return dict(top_words.collect())


def _compute_counterfactual_deltas(
    labelled: DataFrame,
    vocabulary: Mapping[str, int],
    swaps: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Return each distinct feature delta between a sentence and its counterfactual, with its ``count``."""
    schema = arrow_schema(_SPARSE_VECTOR_SCHEMA)

    def iter_deltas(text: str) -> Iterator[dict]:
        if swaps.keys().isdisjoint(_tokenize(text)):
            return
        for words in map(_tokenize, _SENTENCE_PATTERN.findall(text)):
            for counterfactual in generate_counterfactuals(words, swaps):
                delta = Counter(_extract_features(counterfactual, vocabulary))
                delta.subtract(_extract_features(words, vocabulary))
                columns = sorted(column for column, value in delta.items() if value)
                yield {
                    "columns": columns,
                    "values": [delta[column] for column in columns],
                }

    def build_delta_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [row for text in batch["text"] for row in iter_deltas(text.as_py())],
                schema,
            )

    return (
        labelled.select("text")
        .mapInArrow(build_delta_batches, _SPARSE_VECTOR_SCHEMA)
        .groupBy("columns", "values")
        .count()
    )
