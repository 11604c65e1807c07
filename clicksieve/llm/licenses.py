"""Detect licence statements with a paragraph classifier and confirm them against templates.

The classifier is a multinomial logistic regression on binary word 1- to 3-gram features. Licence
families are trained on known notices, augmented with rewording, word dropout and surrounding
corpus text. The `unknown` class is trained on the corpus itself. A temperature and a bias for that
class are then calibrated on a holdout set. A prediction is *confirmed* if the paragraph also
contains most of the n-grams of one of its family's templates.
"""

import random
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    explode,
    get,
    lit,
    pmod,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
)

from clicksieve.llm import license_notices as known
from clicksieve.llm.arrays import (
    HashIndex,
    sizes_to_offsets,
    row_sums,
    to_list_array,
    to_struct_array,
)
from clicksieve.llm.corpus import bounded_sample, read_table, unpack_row, pack_row
from clicksieve.llm.logistic import SparseRows, log_loss, minimise, softmax
from clicksieve.llm.words import Words, map_texts, shingles

UNKNOWN = "unknown"
CLASSES = (UNKNOWN, *sorted({*known.NAMES, *known.NOTICES}))

# Split on newlines that follow a sentence end or precede a blank line; others are line wraps.
_PARAGRAPH_END = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*\n)[ \t\r\n]*"
_FINDINGS_TYPE = (
    "array<struct<paragraph: int, family: string, probability: double, "
    "template_match: double, confirmed: boolean>>"
)
_CONFIRMATION_THRESHOLD = 0.7
_EXAMPLES_PER_CLASS = 120
_EXAMPLE_CHARACTERS = 2_000
_CALIBRATION_FOLDS = 5
_WEIGHT_DECAY = 0.05


class _NgramFeatures:
    """Binary word n-gram vectoriser with a vocabulary built from the given phrases."""

    def __init__(self, phrases: Sequence[str]):
        ngrams = [hashes for hashes, _ in self._grams(phrases)]
        self._index = HashIndex(np.unique(np.concatenate(ngrams)))

    def rows(self, paragraphs: Sequence[str]) -> SparseRows:
        """Return a sparse binary feature matrix with one row per paragraph."""
        num_features, flat_indices = len(self._index), []
        for hashes, offsets in self._grams(paragraphs):
            positions, columns = self._index.find(hashes)
            flat_indices.append(
                (np.searchsorted(offsets, positions, "right") - 1) * num_features
                + columns
            )
        rows, columns = np.divmod(
            np.unique(np.concatenate(flat_indices), return_counts=True)[0], num_features
        )
        offsets = np.searchsorted(rows, np.arange(len(paragraphs) + 1))
        return SparseRows(columns, np.ones(len(columns)), offsets, num_features)

    @staticmethod
    def _grams(texts: Sequence[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        words = Words.normalised(pa.array(texts, pa.large_string()))
        hashes = words.hashes()
        ngrams = [(hashes, words.bounds)]
        for width in (2, 3):
            values, offsets = shingles(hashes, words.bounds, width)
            has_enough_words = np.diff(words.bounds) >= width
            sizes = np.diff(offsets)
            ngrams.append(
                (
                    values[np.repeat(has_enough_words, sizes)],
                    sizes_to_offsets(sizes * has_enough_words),
                )
            )
        return ngrams


class _Templates:
    """Matches paragraphs against the known names and notices of every licence family."""

    def __init__(self) -> None:
        pairs = [
            (label, text)
            for label, family in enumerate(CLASSES)
            for text in _phrases(family)
        ]
        labels, texts = zip(*pairs)
        self._classes = np.array(labels)
        self._features = _NgramFeatures(texts)
        self._rows = self._features.rows(texts)

    def shares(self, paragraphs: Sequence[str]) -> np.ndarray:
        """Return the highest fraction of any template's n-grams found, per paragraph and class."""
        matrix = self._features.rows(paragraphs)
        templates = self._rows
        scores = np.zeros((len(paragraphs), len(CLASSES)))
        for row_scores, start, stop in zip(scores, matrix.bounds, matrix.bounds[1:]):
            present = np.bincount(matrix.columns[start:stop], minlength=matrix.width)
            match_counts = row_sums(present[templates.columns], templates.bounds)
            np.maximum.at(
                row_scores, self._classes, match_counts / np.diff(templates.bounds)
            )
        return scores


@dataclass(frozen=True)
class LicenseClassifier:
    """Calibrated licence classifier. `weights` has one column per class; row 0 holds intercepts."""

    features: _NgramFeatures
    weights: np.ndarray
    templates: _Templates

    @classmethod
    def fit(cls, docs: DataFrame, max_background: int = 1_500) -> "LicenseClassifier":
        """Train on the known notices, with negatives sampled from `docs`, which may be empty.

        Args:
            max_background: Maximum number of background paragraphs to sample. At most one is
                taken per document, and those that match a template are excluded.
        """
        paragraphs = split("text", _PARAGRAPH_END)
        paragraph = get(paragraphs, pmod(F.hash("text"), size(paragraphs)))
        candidates = docs.select(
            explode(array(substring(paragraph, 1, _EXAMPLE_CHARACTERS)))
        )
        sample = [
            text
            for (text,) in bounded_sample(
                candidates, max_background, docs.count()
            ).collect()
        ]
        templates = _Templates()
        is_background = templates.shares(sample).max(axis=1) < _CONFIRMATION_THRESHOLD
        background = [
            text for text, keep in zip(sample, is_background) if text and keep
        ] or [""]

        rng = random.Random(0)
        statements = list(_generate_examples(rng))
        features = _NgramFeatures([text for _, text in statements])
        examples = [
            (label, _add_context(text, background, rng)) for label, text in statements
        ]
        examples += [(0, text) for text in ["", *background]]
        rng.shuffle(examples)
        holdout_size = len(examples) // _CALIBRATION_FOLDS

        def vectorise_examples(
            subset: list[tuple[int, str]],
        ) -> tuple[SparseRows, np.ndarray]:
            labels, texts = zip(*subset)
            return features.rows(texts), np.array(labels)

        weights = _fit_weights(*vectorise_examples(examples[holdout_size:]))
        weights = _calibrate_weights(
            weights, *vectorise_examples(examples[:holdout_size])
        )
        return cls(features, weights, templates)

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add a `licenses` column with one finding per paragraph classified as a licence family.

        Each finding has the zero-based `paragraph` index, the `family`, its `probability`, the
        `template_match` score and a `confirmed` flag. Each row is classified independently on its
        full text; null and empty texts get an empty list. Ties resolve to `unknown`.
        """
        findings = map_texts(self._findings, _FINDINGS_TYPE).alias("licenses")
        return unpack_row(docs.select(pack_row(), findings), licenses=col("licenses"))

    def _findings(self, texts: pa.Array) -> pa.Array:
        paragraphs_by_doc = [
            re.split(_PARAGRAPH_END, text or "") for text in texts.to_pylist()
        ]
        paragraphs = [paragraph for parts in paragraphs_by_doc for paragraph in parts]
        matrix = self.features.rows(paragraphs)
        logits = _logits(matrix, self.weights)
        hit_indices = np.flatnonzero(logits.argmax(axis=1) * np.diff(matrix.bounds))
        probabilities = softmax(logits[hit_indices])
        predictions = probabilities.argmax(axis=1)
        template_scores = self.templates.shares([paragraphs[i] for i in hit_indices])
        match_scores = template_scores[np.arange(len(hit_indices)), predictions]

        doc_offsets = sizes_to_offsets([len(parts) for parts in paragraphs_by_doc])
        hit_offsets = np.searchsorted(hit_indices, doc_offsets)
        findings = to_struct_array(
            paragraph=(
                hit_indices - np.repeat(doc_offsets[:-1], np.diff(hit_offsets))
            ).astype(np.int32),
            family=pa.array(CLASSES).take(predictions),
            probability=probabilities.max(axis=1),
            template_match=match_scores,
            confirmed=match_scores >= _CONFIRMATION_THRESHOLD,
        )
        return to_list_array(findings, hit_offsets)


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's confirmed licence `families` and most probable confirmed finding.

    `family` is `unknown` if nothing was confirmed; `unconfirmed` counts paragraphs to review.
    """
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    confirmed = F.filter("licenses", lambda finding: finding["confirmed"])
    ranked = transform(
        confirmed, lambda x: struct(x["probability"], x.alias("finding"))
    )
    top_finding = array_max(ranked)["finding"]
    return (
        LicenseClassifier.fit(docs)
        .scan(docs)
        .select(
            "doc_id",
            coalesce(top_finding["family"], lit(UNKNOWN)).alias("family"),
            top_finding["probability"].alias("probability"),
            top_finding["template_match"].alias("template_match"),
            sort_array(array_distinct(confirmed["family"])).alias("families"),
            (size("licenses") - size(confirmed)).alias("unconfirmed"),
        )
    )


def _names(family: str) -> list[str]:
    """Return a family's names in both American and British spelling."""
    names = known.NAMES.get(family, ())
    return list(
        dict.fromkeys([*names, *(re.sub(r"\b(.icen)se", r"\1ce", n) for n in names)])
    )


def _phrases(family: str) -> list[str]:
    return [*_names(family), *known.NOTICES.get(family, ())]


def _generate_examples(rng: random.Random) -> Iterator[tuple[int, str]]:
    """Yield synthetic (label, text) pairs: notices with word dropout and templated grants."""
    for label, family in enumerate(CLASSES):
        names = _names(family) if label else known.OTHER_NAMES
        phrases = (
            _phrases(family) if label else [*known.OTHER_NAMES, *known.HARD_NEGATIVES]
        )
        for i in range(_EXAMPLES_PER_CLASS * (1 if label else 3)):
            text = phrases[i % len(phrases)]
            if text in names:
                name = (
                    rng.choice(["the ", "a ", ""]) + text + rng.choice(known.VERSIONS)
                )
                text = rng.choice(known.GRANTS).format(name)
            elif len(words := text.split()) > 8:
                text = " ".join(word for word in words if rng.random() > 0.15)
            if rng.random() < 0.3:
                # A licence takes precedence over the "All rights reserved" that often precedes it.
                rights = rng.choice(["", "All rights reserved. "]) if label else ""
                text = f"Copyright (c) {rng.randint(1990, 2030)} The Authors. {rights}{text}"
            yield label, text


def _add_context(text: str, background: Sequence[str], rng: random.Random) -> str:
    prefix, suffix = (
        rng.choice(background) if rng.random() < 0.3 else "" for _ in range(2)
    )
    return f"{prefix} {text} {suffix}"


def _logits(features: SparseRows, weights: np.ndarray) -> np.ndarray:
    return features.times(weights[1:]) + weights[0]


def _fit_weights(features: SparseRows, labels: np.ndarray) -> np.ndarray:
    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, logit_grad = log_loss(_logits(features, weights), labels)
        grad = np.vstack(
            [logit_grad.sum(axis=0), features.transposed_times(logit_grad)]
        )
        return (
            loss + _WEIGHT_DECAY / 2 * np.vdot(weights, weights),
            grad + _WEIGHT_DECAY * weights,
        )

    return minimise(
        objective, np.zeros((features.width + 1, len(CLASSES))), tolerance=1e-3
    )


def _calibrate_weights(
    weights: np.ndarray, features: SparseRows, labels: np.ndarray
) -> np.ndarray:
    """Apply temperature scaling and an `unknown` class bias, both fitted on the holdout set."""
    logits = _logits(features, weights)
    is_unknown = np.arange(len(CLASSES)) == 0

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, logit_grad = log_loss(
            (1 + params[0]) * logits + params[1] * is_unknown, labels
        )
        grad = np.array([np.vdot(logit_grad, logits), logit_grad[:, 0].sum()])
        return loss + np.vdot(params, params) / 2, grad + params

    scale_delta, unknown_bias = minimise(objective, np.zeros(2))
    calibrated = (1 + scale_delta) * weights
    calibrated[0, 0] += unknown_bias
    return calibrated
