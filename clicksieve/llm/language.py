"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Every letter has a fixed random vector of +1 and -1. An n-gram *binds* its letters: each vector is
rotated by its distance from the end of the n-gram, and the results are multiplied. A text *bundles*
(sums) its n-grams, and a language's prototype bundles its texts. The predicted language is the one
whose prototype has the highest cosine similarity.

All sums are integers, so a model does not depend on the order or partitioning of its training rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    exists,
    greatest,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
)

from clicksieve.llm.arrays import (
    sizes_to_offsets,
    from_lists,
    offsets_to_row_indices,
    splitmix64,
    to_struct_array,
)
from clicksieve.llm.corpus import in_fold, read_table, unpack_row, pack_row
from clicksieve.llm.words import map_texts, text_chunk_slices

UNDETERMINED = "und"

# Sanity check: more distinct labels than this means the wrong column was passed.
_MAX_LANGUAGES = 10_000
_GRAMS_PER_PRODUCT = 1024
_TRAINING_BYTES = 2**20
# Approximate n-gram count at which a text's language signal equals the random noise.
_DISCRIMINATIVE_NGRAMS = 400
_MATCH_TYPE = "lang_pred string, score double, grams double"


@dataclass(frozen=True)
class Encoder:
    """Encodes texts as hyperdimensional vectors.

    Attributes:
        dimensions: A multiple of 64. Unrelated vectors have a cosine near 1 / sqrt(dimensions).
        letters: The length of an n-gram: 1, 2 or 3.
    """

    dimensions: int = 2048
    letters: int = 3

    def __post_init__(self) -> None:
        if self.dimensions % 64 or self.letters not in (1, 2, 3):
            raise ValueError(
                "Dimensions come in multiples of 64, and n-grams have 1 to 3 letters"
            )

    def bundle(
        self, texts: pa.Array, group_ids: np.ndarray, num_groups: int
    ) -> np.ndarray:
        """Sum the text vectors by `group_ids`, returning `num_groups` vectors.

        Each n-gram is weighted by the square root of its frequency in the text, rounded up, so a
        heavily repeated word cannot dominate. Texts without letters contribute nothing.
        """
        ngrams, rows, columns, frequencies = self._count_grams(texts)
        weights = np.ceil(np.sqrt(frequencies))
        sums = np.zeros((num_groups, self.dimensions))
        for start in range(0, len(ngrams), _GRAMS_PER_PRODUCT):
            block = ngrams[start : start + _GRAMS_PER_PRODUCT]
            span = slice(*np.searchsorted(columns, [start, start + len(block)]))
            indices = group_ids[rows[span]] * len(block) + columns[span] - start
            matrix = np.bincount(
                indices, weights[span], num_groups * len(block)
            ).astype(np.float32)
            sums += matrix.reshape(num_groups, -1) @ self.bind(block).astype(np.float32)
        return sums

    def bind(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the vector of each n-gram, given as packed 21-bit code points."""
        signs = np.zeros((len(ngrams), self.dimensions // 64), np.uint64)
        for distance in range(self.letters):
            codepoints = (ngrams.astype(np.uint64) >> (21 * distance)) % 2**21
            # Vectors are stored as sign bits, so multiplication is XOR; one rotation is 64 bits.
            rotated = np.roll(np.arange(signs.shape[1], dtype=np.uint64), distance)
            signs ^= splitmix64((codepoints[:, None] + 1 << 32) + rotated)
        return 1 - 2 * np.unpackbits(signs.view(np.uint8), axis=1).view(np.int8)

    def _count_grams(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the distinct n-grams and sparse (text, n-gram, count) arrays ordered by n-gram.

        Letters are lowercased. Runs of non-letters and text boundaries count as a single space.
        """
        padded = [f" {text or ''} " for text in texts.to_pylist()]
        codepoints = np.frombuffer(
            "".join(padded).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        char_map = np.bincount(codepoints)
        present = np.flatnonzero(char_map)
        char_map[present] = [
            ord(c.lower()[0]) * c.isalpha() for c in map(chr, present.tolist())
        ]
        symbols = char_map[codepoints]
        offsets = sizes_to_offsets([len(text) for text in padded])
        keep_mask = symbols != 0
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[offsets[:-1]] = True
        indices = np.flatnonzero(keep_mask)
        symbols = symbols[indices]
        rows = offsets_to_row_indices(np.searchsorted(indices, offsets))

        ngrams = symbols
        for distance in range(1, self.letters):
            ngrams = ngrams[:-1] << 21 | symbols[distance:]
        is_valid = (rows[: len(ngrams)] == rows[self.letters - 1 :]) & (ngrams != 0)
        encoded = pc.dictionary_encode(pa.array(ngrams[is_valid]))
        keys = (
            encoded.indices.to_numpy() * np.int64(len(texts))
            + rows[: len(ngrams)][is_valid]
        )
        keys, frequencies = np.unique(keys, return_counts=True)
        columns, rows = np.divmod(keys, len(texts))
        return encoded.dictionary.to_numpy(), rows, columns, frequencies


@dataclass(frozen=True)
class LanguageProfiles:
    """A classifier with one unit-length prototype for each of the sorted `languages`."""

    languages: tuple[str, ...]
    prototypes: np.ndarray
    encoder: Encoder

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, encoder: Encoder = Encoder()
    ) -> "LanguageProfiles":
        """Train on all rows with non-null `text` and `lang`, including duplicates."""
        sums_df = (
            labelled_df.select("text", "lang")
            .dropna()
            .mapInArrow(
                partial(_bundle_by_language, encoder),
                "lang string, vector array<bigint>",
            )
            .select("lang", posexplode("vector").alias("axis", "value"))
            .groupBy("lang", "axis")
            .agg(F.sum("value").alias("value"))
            .groupBy("lang")
            .agg(
                sort_array(collect_list(struct("axis", "value")))["value"].alias(
                    "vector"
                )
            )
            .filter(exists("vector", lambda value: value != 0))
        )
        table = sums_df.orderBy("lang").limit(_MAX_LANGUAGES + 1).toArrow()
        if len(table) > _MAX_LANGUAGES:
            raise ValueError(f"`lang` has more than {_MAX_LANGUAGES} values")
        values, _ = from_lists(table["vector"].combine_chunks())
        vectors = values.to_numpy().reshape(-1, encoder.dimensions)
        prototypes = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return cls(tuple(table["lang"].to_pylist()), prototypes, encoder)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred` and `score` (cosine similarity clipped at 0) from each row's full text.

        Rows are scored independently, and ties go to the first language. Texts that are null or
        have no letters get `und` with a score of 0, as do all texts if the model has no languages.
        """
        best_match = map_texts(self._nearest, _MATCH_TYPE)
        scored_df = docs.select(pack_row(), best_match.alias("best"))
        return unpack_row(
            scored_df, lang_pred=col("best.lang_pred"), score=col("best.score")
        )

    def keep_identified(
        self, docs: DataFrame, min_score: float = 0.05, min_long_score: float = 0.0
    ) -> DataFrame:
        """Keep documents whose predicted language meets a length-dependent score threshold.

        A short text has too few of its language's n-grams for a high cosine similarity, so the
        threshold increases with length. Texts that are null or have no letters are dropped.

        Args:
            min_score: Minimum score for any text; about what an unknown script scores by chance.
            min_long_score: Minimum score for very long texts. About 0.35 also rejects unrelated
                languages in a known script. Set it only for profiles trained on deduplicated data:
                a large duplicate cluster skews its prototype away from typical texts.
        """
        scored_df = docs.select(
            pack_row(), map_texts(self._nearest, _MATCH_TYPE).alias("best")
        )
        lang, score, num_ngrams = (
            col("best")[name] for name in ("lang_pred", "score", "grams")
        )
        threshold = min_long_score * sqrt(
            num_ngrams / (num_ngrams + _DISCRIMINATIVE_NGRAMS)
        )
        is_identified = (lang != UNDETERMINED) & (
            score >= greatest(threshold, lit(min_score))
        )
        return unpack_row(scored_df.filter(is_identified))

    def _nearest(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        norms = np.zeros(len(texts))
        if self.languages:
            vectors = self.encoder.bundle(texts, np.arange(len(texts)), len(texts))
            norms = np.linalg.norm(vectors, axis=1)
            similarities = (
                vectors[norms > 0] @ self.prototypes.T / norms[norms > 0, None]
            )
            labels[norms > 0] = np.array(self.languages, object)[
                similarities.argmax(axis=1)
            ]
            scores[norms > 0] = similarities.max(axis=1).round(9).clip(0, 1)
        # Weights are sqrt(frequency), so a vector's squared norm gives an n-gram count estimate.
        return to_struct_array(
            lang_pred=pa.array(labels, pa.string()),
            score=scores,
            grams=norms**2 / self.encoder.dimensions,
        )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every stored document's language, excluding a `held_out` quarter from training."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", in_fold(2, folds=4))
    profiles = LanguageProfiles.fit(docs.filter(~col("held_out")))
    return profiles.predict(docs).drop("text", "lang")


def _bundle_by_language(
    encoder: Encoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = pc.dictionary_encode(batch["lang"])
        texts, label_ids, count = (
            batch["text"],
            labels.indices.to_numpy(),
            len(labels.dictionary),
        )
        chunks = text_chunk_slices(texts, _TRAINING_BYTES)
        sums = sum(
            encoder.bundle(texts[chunk], label_ids[chunk], count) for chunk in chunks
        )
        yield pa.record_batch(
            {"lang": labels.dictionary, "vector": list(sums.astype(np.int64))}
        )
