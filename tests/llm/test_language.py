"""Tests for language identification: trigram encoding, held-out accuracy and edge cases."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from clicksieve.llm.corpus import read_table
from clicksieve.llm.language import Encoder, LanguageProfiles, language_predictions
from tests.build import make_df
from tests.compare import collect_rows
from tests.llm.texts import (
    DOCS_SCHEMA,
    make_df_with_colliding_columns,
    generate_text,
    check_and_drop_colliding_columns,
)

LABELLED_SCHEMA = f"{DOCS_SCHEMA}, lang string"
ALPHABETS = {"aa": "abdeko", "bb": "ilmnuö", "cc": "αβγδεο"}
EXAMPLES = [
    (n, generate_text(n, 80, alphabet), lang)
    for lang, alphabet in ALPHABETS.items()
    for n in range(20)
]


def test_text_vector_is_weighted_sum_of_trigram_vectors():
    encoder = Encoder()
    normalized = " abab ab é ".replace(" ", "\0")
    counts = Counter(normalized[i : i + 3] for i in range(len(normalized) - 2))
    trigrams = np.array([ord(a) << 42 | ord(b) << 21 | ord(c) for a, b, c in counts])
    expected = [math.ceil(count**0.5) for count in counts.values()] @ encoder.bind(
        trigrams
    )
    texts = pa.array(["other", "AbAB, 12 ab...É", None, "?!"])
    vectors = encoder.bundle(texts, np.arange(4), 4)
    assert (vectors[1] == expected).all() and not vectors[2:].any()


def test_trigram_encoding_is_order_sensitive():
    abc, cba = Encoder().bind(np.array([1 << 42 | 2 << 21 | 3, 3 << 42 | 2 << 21 | 1]))
    assert set(abc) == {-1, 1} and abs(np.mean(abc * cba)) < 0.1


def test_held_out_accuracy(spark, small_shop):
    labels_df = read_table(spark, small_shop, "documents").select("doc_id", "lang")
    rows = language_predictions(spark, small_shop).join(labels_df, "doc_id").collect()
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == labels_df.count() and 0.2 < len(held_out) / len(rows) < 0.3
    assert np.mean([row.lang == row.lang_pred for row in held_out]) >= 0.99
    assert all(0 <= row.score <= 1 for row in rows)


def test_fit_and_predict_handle_edge_cases(spark):
    invalid_rows = [(None, None, "dd"), (1, "123", "ee"), (2, "unlabelled", None)]
    relabelled_rows = [(n, text, "zz") for n, text, lang in EXAMPLES if lang == "aa"]
    labelled_df = make_df_with_colliding_columns(
        spark, LABELLED_SCHEMA, EXAMPLES + invalid_rows + relabelled_rows
    )
    profiles = LanguageProfiles.fit(labelled_df)
    assert profiles.languages == ("aa", "bb", "cc", "zz")
    assert (
        LanguageProfiles.fit(labelled_df.repartition(3)).prototypes
        == profiles.prototypes
    ).all()

    mixed_text = (
        generate_text(0, 30, ALPHABETS["aa"])
        + " "
        + generate_text(0, 100_000, ALPHABETS["cc"])
    )
    expected_langs = {
        None: "und",
        "": "und",
        "12 + 3": "und",
        mixed_text: "cc",
        generate_text(77, 9, "abdeko"): "aa",
    }
    docs = make_df_with_colliding_columns(
        spark, DOCS_SCHEMA, [(None, text) for text in expected_langs] * 2
    )
    rows = check_and_drop_colliding_columns(
        profiles.predict(docs.withColumn("score", lit("stale")))
    )
    assert [(row["text"], row["lang_pred"]) for row in rows] == list(
        expected_langs.items()
    ) * 2
    assert all((row["score"] == 0) == (row["lang_pred"] == "und") for row in rows)

    unseen_lang_df = make_df_with_colliding_columns(
        spark, DOCS_SCHEMA, [(5, generate_text(5, 200, "あいうえお"))]
    )
    identified_rows = check_and_drop_colliding_columns(
        profiles.keep_identified(docs.union(unseen_lang_df))
    )
    assert [row["text"] for row in identified_rows] == list(expected_langs)[3:] * 2


def test_min_long_score_applies_only_to_long_texts(spark):
    profiles = LanguageProfiles.fit(make_df(spark, LABELLED_SCHEMA, EXAMPLES))
    texts = [
        generate_text(90, 2, "abdeko"),
        generate_text(91, 500, "abdeko"),
        generate_text(92, 500, "abdekorstvwxyzhf"),
    ]
    docs = make_df(spark, DOCS_SCHEMA, list(enumerate(texts)))
    assert [row.doc_id for row in profiles.keep_identified(docs).collect()] == [0, 1, 2]
    filtered_df = profiles.keep_identified(docs, min_long_score=0.35)
    assert [row.doc_id for row in filtered_df.collect()] == [0, 1]


def test_empty_training_set_predicts_undetermined(spark):
    profiles = LanguageProfiles.fit(make_df(spark, LABELLED_SCHEMA, []))
    assert collect_rows(
        profiles.predict(make_df(spark, DOCS_SCHEMA, [(1, "abc")]))
    ) == [(1, "abc", "und", 0.0)]
