"""Remove repeated passages from a corpus using longest-previous-factor (LPF) arrays.

A substring of `length` bytes has an earlier occurrence if and only if the LPF at its start is at
least `length`. The suffix array of a large corpus does not fit in memory, so it is built in
independent buckets:

1. Suffixes are bucketed by the minimizer of their first `length` bytes, so suffixes with that
   prefix in common share a bucket. Consecutive suffixes with the same minimizer form a *phrase*.
2. As in prefix-free parsing (Boucher et al., 2019), identical phrases are sorted only once, which
   reduces skew from frequent passages. Phrases are first shuffled as digests, and their bytes are
   fetched only for buckets with more than one distinct phrase.
3. The suffix, LCP and LPF arrays are built for each of those buckets.
4. A bucket too large for one task, e.g. because of a boilerplate line, is parsed again with longer
   minimizers. The last pass uses the whole substring, so each bucket holds a single phrase.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count_if,
    inline,
    lag,
    lead,
    lit,
    sha2,
    struct,
    when,
    xxhash64,
)

from clicksieve.llm import phrases
from clicksieve.llm.corpus import read_table, text_bytes, unpack_row, pack_row
from clicksieve.llm.phrases import DOCUMENT_KEYS, POSITION_KEYS
from clicksieve.operators.joins import join_lookup
from clicksieve.operators.skew import HotKeys
from clicksieve.scratch import Store, materialize, ensure_materialised, working_tables

# DuckDB SQL equivalent of `repeat_removal_report`. Bytes are represented as pairs of hex digits.
REPEAT_REMOVAL_SQL = """
WITH texts AS (
    SELECT row_number() OVER () AS doc, doc_id, hex(encode(coalesce(text, ''))) AS digits
    FROM documents
), stretches AS (
    SELECT doc, base, digits[2 * base + 1 : 2 * base + 1398] AS digits
    FROM (SELECT doc, digits, unnest(range(0, strlen(digits) // 2, 500)) AS base FROM texts)
), strings AS (
    SELECT doc, base + step AS place, digits[2 * step + 1 : 2 * step + 400] AS string
    FROM (SELECT *, unnest(range(least(500, strlen(digits) // 2))) AS step FROM stretches)
), starts AS (
    SELECT doc, place, byte, whole AND count(*) OVER (PARTITION BY digest) > 1 AS repeats
    FROM (
        SELECT doc, place, string[1:2] AS byte, strlen(string) = 400 AS whole,
            md5_number(string) AS digest
        FROM strings
    )
), bytes AS (
    SELECT doc, place, byte, bool_or(repeats) OVER (earlier ROWS 199 PRECEDING) AS removed,
        bool_or(repeats) OVER (earlier ROWS BETWEEN 200 PRECEDING AND 1 PRECEDING) AS follows_cut
    FROM starts WINDOW earlier AS (PARTITION BY doc ORDER BY place)
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (removed AND follows_cut IS NOT TRUE) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
        AS kept_sha256
FROM texts LEFT JOIN bytes USING (doc) GROUP BY doc, doc_id
"""

_BUCKET_LIMIT = 512
_MAX_ID = 2**63 - 1


def find_repeats(
    docs: DataFrame,
    length: int = 200,
    keep_first: bool = True,
    whole_characters: bool = False,
    bucket_limit: int = _BUCKET_LIMIT,
) -> DataFrame:
    """Add `removed` (the maximal byte ranges covered by repeats) and `kept` (the remaining bytes).

    A repeat is a substring of `length` UTF-8 bytes that also starts earlier in the input, ordered
    by `doc_id` and then by offset. It may overlap the earlier occurrence but never spans
    documents. Null and short texts have no repeats, and `kept` is empty for a null text. Null ids
    sort last, and different texts with the same id are ordered by hash. Rows with the same id and
    text get the same result: none counts as earlier than another, but without `keep_first` they
    count as duplicates of each other.

    Args:
        keep_first: If false, every occurrence of a duplicated substring is a repeat, including
            the first.
        whole_characters: Keep characters that a range only partially covers.
        bucket_limit: Maximum number of phrases to sort in one bucket. Does not affect the result.
    """
    deduplicated = _remove_repeat_spans(
        docs, length, keep_first, whole_characters, bucket_limit
    )
    return unpack_row(deduplicated, removed=col("removed"), kept=col("kept"))


def drop_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove later occurrences of passages from `text` and drop documents that become empty.

    Null and empty texts are left unchanged. See `find_repeats` for how occurrences are ordered.
    """
    deduplicated = _remove_repeat_spans(
        docs, length, keep_first=True, whole_characters=True, bucket_limit=_BUCKET_LIMIT
    )
    is_unchanged = F.size("removed") == 0
    text = when(is_unchanged, col("row.text")).otherwise(col("kept").cast("string"))
    row = array(col("row").withField("text", text))
    # Avoid a filter here: predicate pushdown would evaluate the span removal UDF twice.
    return deduplicated.select(inline(when(is_unchanged | (F.length("kept") > 0), row)))


def repeat_removal_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document statistics for removing all copies of repeated 200-byte substrings."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    size = F.length(text_bytes()).cast("bigint")
    return find_repeats(docs, keep_first=False).select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _remove_repeat_spans(
    docs: DataFrame,
    length: int,
    keep_first: bool,
    whole_characters: bool,
    bucket_limit: int,
) -> DataFrame:
    """Return each input row as a `row` struct, with its `removed` ranges and `kept` bytes."""
    if length < 1:
        raise ValueError("A repeat has at least one byte")
    keyed = ensure_materialised(docs, "documents").select(
        pack_row(),
        coalesce("doc_id", lit(_MAX_ID)).alias("doc"),
        xxhash64("text").alias("tag"),
    )
    data = coalesce("row.text", lit("")).cast("binary")
    passages = keyed.select(
        *DOCUMENT_KEYS, lit(0).cast("bigint").alias("origin"), data.alias("data")
    )
    with working_tables(docs.sparkSession, "repeats") as store:
        spans = _repeat_spans(passages, length, keep_first, bucket_limit, store)
        spans_by_doc = materialize(
            spans.groupBy(*DOCUMENT_KEYS).agg(_collect_spans()), "repeats"
        )

    has_spans = col("spans").isNotNull()
    remove_udf = arrow_udf(
        lambda *columns: phrases.remove_spans(*columns, whole_characters),
        phrases.REMOVAL_RESULT_TYPE,
    )
    joined = join_lookup(keyed, spans_by_doc, DOCUMENT_KEYS, "left")
    kept_bytes = when(has_spans, col("cut.kept")).otherwise(data).alias("kept")
    return joined.withColumn("cut", remove_udf(when(has_spans, data), "spans")).select(
        "row", "cut.removed", kept_bytes
    )


def _repeat_spans(
    passages: DataFrame, length: int, keep_first: bool, bucket_limit: int, store: Store
) -> DataFrame:
    """Return the byte ranges covered by repeats. The ranges may overlap.

    Each passage holds the `data` that starts at offset `origin` in its document.
    """
    search = partial(phrases.search, length, keep_first)
    span_dfs = []
    for gram_size in sorted({length // 3 + 1, length - length // 12, length}):
        parse = partial(phrases.parse, length, keep_first, gram_size)
        parsed = store(passages.mapInArrow(parse, phrases.PHRASE_SCHEMA))
        is_span = col("bucket").isNull()
        classified = store(
            _compare_digests(parsed.filter(~is_span), keep_first, bucket_limit)
        )

        passage_keys = [*DOCUMENT_KEYS, "origin"]
        spans_to_fetch = (
            classified.filter("has_rival")
            .groupBy(*passage_keys)
            .agg(_collect_spans("bucket", "is_crowded"))
        )
        passages_with_spans = join_lookup(passages, spans_to_fetch, passage_keys)
        candidates = store(
            passages_with_spans.mapInArrow(phrases.fetch, phrases.DATA_SCHEMA)
        )
        buckets = candidates.filter(~col("is_crowded")).groupBy("bucket")
        buckets = buckets.agg(
            collect_set(struct(*POSITION_KEYS, "data")).alias("phrases")
        )
        span_dfs += [
            buckets.mapInArrow(search, phrases.SPAN_SCHEMA),
            parsed.filter(is_span).select(*POSITION_KEYS, "end"),
            classified.filter("is_repeat").select(*POSITION_KEYS, "end"),
        ]
        passages = (
            candidates.filter("is_crowded")
            .select(*POSITION_KEYS, "data")
            .toDF(*passage_keys, "data")
        )
        if passages.isEmpty():
            break
    return reduce(DataFrame.union, span_dfs)


def _compare_digests(
    parsed: DataFrame, keep_first: bool, bucket_limit: int
) -> DataFrame:
    """Return the phrases that are exact duplicates or that need a byte-level comparison.

    The latter are the first occurrence of each digest in a salted or multi-digest bucket.
    """
    hot_keys = HotKeys.measure(parsed, ["bucket"])
    is_salted = hot_keys.matches if hot_keys else lit(False)
    ordered_window = Window.partitionBy(*hot_keys.join_keys).orderBy(
        "digest", *POSITION_KEYS
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    current = struct("digest", *POSITION_KEYS)
    windowed = hot_keys.scatter(parsed, together=["digest"]).withColumns(
        {
            "previous": lag(current).over(ordered_window),
            "next": lead("digest").over(ordered_window),
        }
    )
    candidates = windowed.filter(
        coalesce("previous.digest", "next").isNotNull() | is_salted
    )

    is_first = ~col("previous.digest").eqNullSafe(col("digest"))
    if keep_first:
        is_repeat = ~is_first & (col("previous") != current)
    else:
        is_repeat = ~is_first | col("next").eqNullSafe(col("digest"))
    distinct_count = col("kinds")
    classified = candidates.withColumn(
        "kinds", count_if(is_first).over(full_window)
    ).select(
        *POSITION_KEYS,
        "end",
        "origin",
        "bucket",
        is_repeat.alias("is_repeat"),
        (is_first & ((distinct_count > 1) | is_salted)).alias("has_rival"),
        ((distinct_count > bucket_limit) | is_salted).alias("is_crowded"),
    )
    return classified.filter(col("is_repeat") | col("has_rival"))


def _collect_spans(*extra_columns: str) -> Column:
    return collect_set(struct("start", "end", *extra_columns)).alias("spans")
