"""The span classifier, trained on the corpus itself without a single hand-made label.

Labelers vote on every candidate span. Expectation-maximisation over the counts of all vote patterns turns the votes
into probabilities. A logistic regression learns those from the votes and from each span's shape and neighbouring
words, which lets it accept spans on which every labeler abstained.
"""

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.columns import map_values, clean_text_column, uniform_hash
from ledgerloom.llm.logistic import SparseRows, fit_logistic, sigmoid
from ledgerloom.llm.pii.gazetteer import DEFAULT_GAZETTEER, Gazetteer
from ledgerloom.llm.pii.label_model import estimate_reliabilities, compute_posterior
from ledgerloom.llm.pii.labelers import LABELERS, Candidate
from ledgerloom.llm.pii.patterns import Span, find_base_spans, find_candidate_spans
from ledgerloom.sources.scratch import materialize, materialized

_VOTE_FEATURES = 2 * len(LABELERS)
_HASHED_FEATURES = 2**16
_VOTE_L2_PENALTY = 0.002
_HASHED_L2_PENALTY = 2.0
# A span without any vote is probably harmless, but that is weak evidence: the labelers may just not know it.
_ABSTAIN_TARGET = 0.05
_ABSTAIN_SAMPLE_WEIGHT = 0.2
_CANDIDATE_SCHEMA = "candidates array<struct<kind: string, start: long, votes: array<int>, features: array<int>>>"


@dataclass(frozen=True)
class SpanClassifier:
    """Feature weights, and for inspection the reliability that was estimated for each labeler."""

    gazetteer: Gazetteer
    reliabilities: dict[str, float]
    weights: np.ndarray

    def probability(self, text: str, span: Span) -> float:
        """How likely a candidate span is to be personal data."""
        return float(
            sigmoid(
                self.weights[
                    _extract_votes_and_features(text, span, self.gazetteer)[1]
                ].sum()
            )
        )


def train_span_classifier(
    docs: DataFrame,
    gazetteer: Gazetteer = DEFAULT_GAZETTEER,
    max_examples: int = 200_000,
) -> SpanClassifier:
    """Train on the candidate spans of every whole ``text``; ``doc_id`` only seeds the sample.

    Reliabilities come from all spans, through counts per kind and vote pattern, of which there are a few ten
    thousand at most. The regression is fitted on at most ``max_examples`` spans, drawn evenly from those patterns
    and weighted by how many spans each stands for. A corpus without candidates gives a classifier that adds nothing.
    """

    def describe_all(text: str) -> list[list[tuple]]:
        spans = find_candidate_spans(text, find_base_spans(text))
        return [
            [
                (
                    span.kind,
                    span.start,
                    *_extract_votes_and_features(text, span, gazetteer),
                )
                for span in spans
            ]
        ]

    described = docs.select(
        "doc_id",
        map_values(describe_all, clean_text_column(), _CANDIDATE_SCHEMA).alias("found"),
    )
    spans = described.select("doc_id", F.inline("found.candidates"))
    with materialized(docs.sparkSession, spans) as candidates:
        patterns = materialize(candidates.groupBy("kind", "votes").count())
        tally = patterns.toArrow()
        quota = max(max_examples // max(len(tally), 1), 1)
        priority = uniform_hash("doc_id", "start", "features") * F.col("count")
        drawn = candidates.join(F.broadcast(patterns), ["kind", "votes"]).filter(
            priority < quota
        )
        examples = (
            drawn.orderBy(priority)
            .limit(max_examples)
            .select("votes", "features", "count")
            .toArrow()
        )

    reliabilities = estimate_reliabilities(
        _to_vote_matrix(tally), tally["count"].to_numpy()
    )
    weights = _fit_weights(
        examples,
        reliabilities,
        stands_for=np.maximum(examples["count"].to_numpy() / quota, 1),
    )
    return SpanClassifier(
        gazetteer,
        {one.__name__: float(r) for one, r in zip(LABELERS, reliabilities)},
        weights,
    )


def _fit_weights(
    examples: pa.Table, reliabilities: np.ndarray, stands_for: np.ndarray
) -> np.ndarray:
    """Each span is shown twice, with its votes and without, so the other features must explain the label too."""
    votes = _to_vote_matrix(examples)
    rows = SparseRows.from_lists(examples["features"])
    voted = votes.any(axis=1)
    hashed = rows.columns >= _VOTE_FEATURES
    both_ways = SparseRows(
        np.concatenate([rows.rows, rows.rows[hashed] + rows.height]),
        np.concatenate([rows.columns, rows.columns[hashed]]),
        np.concatenate([rows.values, rows.values[hashed]]),
        2 * rows.height,
    )
    return fit_logistic(
        both_ways,
        targets=np.tile(
            np.where(voted, compute_posterior(votes, reliabilities), _ABSTAIN_TARGET), 2
        ),
        importance=np.tile(stands_for * np.where(voted, 1, _ABSTAIN_SAMPLE_WEIGHT), 2),
        shrinkage=np.repeat(
            [_VOTE_L2_PENALTY, _HASHED_L2_PENALTY], [_VOTE_FEATURES, _HASHED_FEATURES]
        ),
    )


def _to_vote_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["votes"].combine_chunks().flatten().to_numpy().reshape(-1, len(LABELERS))
    )


def _extract_votes_and_features(
    text: str, span: Span, gazetteer: Gazetteer
) -> tuple[list[int], list[int]]:
    """The labelers' votes on a span, and the numbers of its features."""
    candidate = Candidate.at(text, span)
    votes = [labeler(candidate, gazetteer) for labeler in LABELERS]
    layout = re.sub(r"[^\W\d_]+", "a", re.sub(r"\d", "9", candidate.value))
    traits = [
        "kind",
        f"shape {len(candidate.value) if span.kind == 'secret' else layout}",
        *(f"word {word}" for word in candidate.words if word.isalpha()),
        *(
            f"before {distance} {word}"
            for distance, word in enumerate(reversed(candidate.words_before))
        ),
        *(
            f"after {distance} {word}"
            for distance, word in enumerate(candidate.words_after)
        ),
    ]
    hashed = {
        _VOTE_FEATURES + zlib.crc32(f"{span.kind} {trait}".encode()) % _HASHED_FEATURES
        for trait in traits
    }
    return votes, [
        2 * labeler + (vote < 0) for labeler, vote in enumerate(votes) if vote
    ] + sorted(hashed)
