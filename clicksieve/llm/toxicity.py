"""A toxicity classifier with a counterfactual fairness penalty on identity terms.

The model is a logistic regression on words and word stems. Labelled corpora mention some groups
mostly in abusive text, so an unconstrained model learns to flag the mention itself. Counterfactual
logit pairing (Garg et al., 2019) mitigates this bias: identity terms in the labelled sentences
are swapped for others, and the squared logit difference is added to the loss.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    desc,
    explode_outer,
    sqrt,
    try_divide,
    xxhash64,
)

from clicksieve.llm.arrays import (
    HashIndex,
    distinct_per_row,
    from_lists,
    offsets_to_row_indices,
    to_list_array,
    to_struct_array,
)
from clicksieve.llm.corpus import (
    bounded_sample,
    in_fold,
    read_table,
    unpack_row,
    pack_row,
)
from clicksieve.llm.logistic import SparseRows, log_loss, minimise, softmax
from clicksieve.llm.words import Words, map_texts
from clicksieve.scratch import working_tables

# Common English identity terms, grouped by category. Terms are only swapped within a category.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "transgender", "trans", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    ("black", "white", "asian", "hispanic", "latino", "arab", "indigenous"),
    ("african", "american", "european", "mexican", "indian", "chinese", "japanese"),
    ("immigrants", "refugees", "foreigners", "citizens", "locals"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)

# Word prefixes of these byte lengths serve as stems, so inflected forms share features.
_STEM_BYTES = (4, 6)
# Added to a text's word count, so that a single word does not dominate a very short text.
_PRIOR_WORDS = 50
# A feature's association with the toxic class must exceed this z-score.
_MIN_EVIDENCE = 3.5
_PRIOR_TEXTS = 3
_WEIGHT_DECAY = 0.01
_ROW_TYPE = "columns array<int>, values array<double>"


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of feature hashes and a column vector of `weights`, intercept first."""

    vocabulary: HashIndex
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        fairness: float = 10.0,
        identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
        max_per_class: int = 5_000,
        max_features: int = 4_096,
        max_swaps: int = 50_000,
    ) -> "ToxicityModel":
        """Train on the documents that `labels` marks as `toxic` (1) or not (0) by `doc_id`.

        Null ids and labels are ignored, and an id with conflicting labels counts as toxic. With
        only one class, every text gets the same score; with no labels, that score is 0.5.

        Args:
            fairness: Weight of the counterfactual penalty; 0 disables it.
            max_per_class: Maximum number of texts sampled from each class.
            max_features: Maximum vocabulary size; the most discriminative features are kept.
            max_swaps: Maximum number of distinct counterfactual pairs; the most frequent are kept.
        """
        with working_tables(docs.sparkSession, "toxicity") as store:
            examples = store(_sample_training_examples(docs, labels, max_per_class))
            features = _select_discriminative_features(examples, max_features)
            vocabulary = HashIndex(features["feature"].to_numpy().view(np.uint64))
            vector = map_texts(
                lambda texts: _to_arrow(_rows(vocabulary, texts)), _ROW_TYPE
            )
            sample = examples.select(
                "toxic", vector.alias("row"), xxhash64("text").alias("order")
            )
            sample = sample.toArrow().sort_by(
                [("order", "ascending"), ("toxic", "ascending")]
            )
            compute_deltas = partial(
                _counterfactual_changes, vocabulary, identity_terms
            )
            swaps = examples.mapInArrow(
                compute_deltas, f"row struct<{_ROW_TYPE}>, weight double"
            )
            swaps = swaps.groupBy("row").agg(F.sum("weight").alias("weight"))
            swaps = swaps.orderBy(desc("weight"), "row").limit(max_swaps).toArrow()

        weights = _fit_weights(
            _from_arrow(sample["row"], len(vocabulary)),
            sample["toxic"].to_numpy(),
            _from_arrow(swaps["row"], len(vocabulary)),
            fairness * swaps["weight"].to_numpy(),
            features["lean"].to_numpy(),
        )
        return cls(vocabulary, weights)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability that the row's full text is toxic, using only that text.

        Null and empty texts get the same score as a text with only out-of-vocabulary words.
        """
        score = map_texts(
            partial(_predict_probabilities, self.vocabulary, self.weights), "double"
        )
        return unpack_row(
            docs.select(pack_row(), score.alias("score")), score=col("score")
        )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every stored document, excluding one `held_out` fold of five from training."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    is_held_out = in_fold(0, folds=5)
    model = ToxicityModel.fit(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Sample distinct (`text`, `toxic`) rows. Sampling ids first avoids shuffling the corpus."""
    labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    labels = labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    negatives, positives = (
        bounded_sample(labels.filter(col("toxic") == label), max_per_class)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", "text").join(
        broadcast(negatives.union(positives)), "doc_id"
    )
    deduplicated = texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    return deduplicated.select("text", "toxic").distinct()


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word and stem hashes, and the offsets that delimit each text."""
    words = Words.normalised(texts)
    hash_arrays = [
        words.hashes(),
        *(words.hashes(size) + np.uint64(size) for size in _STEM_BYTES),
    ]
    return np.stack(hash_arrays, axis=1).ravel(), words.bounds * len(hash_arrays)


def _select_discriminative_features(examples: DataFrame, limit: int) -> pa.Table:
    """Select features over-represented in toxic texts, with their effect size `lean` (0 to 1)."""

    def extract_distinct_features(texts: pa.Array) -> pa.Array:
        values, offsets, _ = distinct_per_row(*_features(texts))
        return to_list_array(values.view(np.int64), offsets)

    base_rate = examples.agg(avg("toxic")).first()[0] or 0.0
    hashed = examples.select(
        "toxic", map_texts(extract_distinct_features, "array<bigint>").alias("all")
    )
    by_feature = hashed.select("toxic", explode_outer("all").alias("feature")).groupBy(
        "feature"
    )
    doc_count = count("feature")
    excess_toxic = F.sum("toxic") - count("*") * base_rate
    feature_stats = by_feature.agg(
        try_divide(excess_toxic, sqrt(doc_count * base_rate * (1 - base_rate))).alias(
            "evidence"
        ),
        try_divide(excess_toxic, (doc_count + _PRIOR_TEXTS) * (1 - base_rate)).alias(
            "lean"
        ),
    )
    significant_features = feature_stats.filter(col("evidence") > _MIN_EVIDENCE)
    return (
        significant_features.orderBy(desc("evidence"), "feature").limit(limit).toArrow()
    )


def _rows(vocabulary: HashIndex, texts: pa.Array) -> SparseRows:
    """Vectorise texts as the square root of each feature's frequency per hundred words."""
    hashes, offsets = _features(texts)
    positions, columns = vocabulary.find(hashes)
    columns, row_offsets, counts = distinct_per_row(
        columns, np.searchsorted(positions, offsets)
    )
    smoothed_lengths = np.diff(offsets) / (1 + len(_STEM_BYTES)) + _PRIOR_WORDS
    values = np.sqrt(
        100 * counts / smoothed_lengths[offsets_to_row_indices(row_offsets)]
    )
    return SparseRows(columns, values, row_offsets, len(vocabulary))


def _counterfactual_changes(
    vocabulary: HashIndex,
    kinds: Sequence[Sequence[str]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield per-sentence feature deltas for identity term swaps; a term's swap weights sum to 1."""
    substitutes = {
        term: [other for other in group if other != term]
        for group in kinds
        for term in group
    }
    for batch in batches:
        delta_weights = Counter()
        for text in batch["text"].drop_null().to_pylist():
            for sentence in re.split(r"[.!?\n]", text.lower()):
                words = re.findall(r"\w+", sentence)
                for term in substitutes.keys() & words:
                    variants = [
                        " ".join(substitute if word == term else word for word in words)
                        for substitute in [term, *substitutes[term]]
                    ]
                    for delta in _differences_from_first(
                        _rows(vocabulary, pa.array(variants))
                    ):
                        delta_weights[delta] += 1 / len(substitutes[term])
        if delta_weights:
            columns, values = zip(*delta_weights)
            rows = to_struct_array(
                columns=pa.array(columns, pa.list_(pa.int32())), values=values
            )
            yield pa.record_batch({"row": rows, "weight": list(delta_weights.values())})


def _differences_from_first(rows: SparseRows) -> Iterator[tuple[tuple, tuple]]:
    """Yield each row minus the first as sparse (columns, values), skipping all-zero results."""
    columns, column_indices = np.unique(rows.columns, return_inverse=True)
    dense = np.zeros((len(rows.bounds) - 1, len(columns)))
    dense[offsets_to_row_indices(rows.bounds), column_indices] = rows.values
    for delta in dense[1:] - dense[0]:
        if delta.any():
            yield tuple(columns[delta != 0].tolist()), tuple(delta[delta != 0].tolist())


def _fit_weights(
    rows: SparseRows,
    labels: np.ndarray,
    deltas: SparseRows,
    penalties: np.ndarray,
    effect_sizes: np.ndarray,
) -> np.ndarray:
    """Minimise log loss plus the squared logit differences of `deltas`, weighted by `penalties`.

    Weights are scaled by `effect_sizes`, so weight decay shrinks discriminative features less.
    """
    scales = np.append(1.0, effect_sizes)[:, None]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params * scales
        loss, errors = log_loss(_logits(rows, weights), labels)
        logit_diffs = deltas.times(weights[1:])
        weighted_diffs = penalties[:, None] * logit_diffs
        grad = rows.transposed_times(errors[:, 1:]) + 2 * deltas.transposed_times(
            weighted_diffs
        )
        grad = np.vstack([errors[:, 1].sum(), grad]) * scales + _WEIGHT_DECAY * params
        return (
            loss
            + np.vdot(weighted_diffs, logit_diffs)
            + _WEIGHT_DECAY / 2 * np.vdot(params, params),
            grad,
        )

    return minimise(objective, np.zeros_like(scales)) * scales


def _predict_probabilities(
    vocabulary: HashIndex, weights: np.ndarray, texts: pa.Array
) -> pa.Array:
    return pa.array(softmax(_logits(_rows(vocabulary, texts), weights))[:, 1])


def _logits(rows: SparseRows, weights: np.ndarray) -> np.ndarray:
    """Return the logits of the non-toxic class (fixed at 0) and the toxic class."""
    return np.pad(rows.times(weights[1:]) + weights[0], [(0, 0), (1, 0)])


def _to_arrow(rows: SparseRows) -> pa.Array:
    return to_struct_array(
        columns=to_list_array(rows.columns, rows.bounds),
        values=to_list_array(rows.values, rows.bounds),
    )


def _from_arrow(rows: pa.ChunkedArray, num_features: int) -> SparseRows:
    (columns, offsets), (values, _) = map(from_lists, rows.combine_chunks().flatten())
    return SparseRows(columns.to_numpy(), values.to_numpy(), offsets, num_features)
