"""Tests for toxicity scoring: held-out accuracy and identity-term bias."""

import pytest
from pyspark.sql.functions import lit

from clicksieve.llm.corpus import read_table
from clicksieve.llm.toxicity import ToxicityModel, toxicity_scores
from tests.build import make_df
from tests.llm.texts import (
    DOCS_SCHEMA,
    make_df_with_colliding_columns,
    generate_text,
    check_and_drop_colliding_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"

# The identity terms and the insult are fictional.
GROUPS = [("zorbian", "quillish", "vexan")]
INSULT = "grumbleworm"


def make_biased_examples(spark):
    """Build training data where one identity term is in most toxic texts but few clean ones."""
    texts = [(1, f"{'zorbian' if n % 5 else ''} {INSULT}") for n in range(100)]
    texts += [
        (0, "zorbian" if n < 2 else ["quillish", "vexan", ""][n % 3])
        for n in range(300)
    ]
    docs = [
        (n, f"{generate_text(n, 8)} {words}. {generate_text(-n, 5)}.")
        for n, (_, words) in enumerate(texts)
    ]
    labels = [(n, toxic) for n, (toxic, _) in enumerate(texts)]
    docs += [(None, INSULT), (900, None), (901, ""), docs[0]]
    labels += [(None, 1), (900, 0), (901, None), (0, 0), (5_000, 1)]
    return make_df_with_colliding_columns(
        spark, DOCS_SCHEMA, docs
    ), make_df_with_colliding_columns(spark, LABELS_SCHEMA, labels)


def score_texts(spark, model, texts):
    docs = make_df_with_colliding_columns(
        spark, DOCS_SCHEMA, [(None, text) for text in texts]
    ).withColumn("score", lit(7))
    return [row["score"] for row in check_and_drop_colliding_columns(model.score(docs))]


def test_score_is_stable_when_identity_terms_are_swapped(spark):
    examples = make_biased_examples(spark)
    texts = [
        f"my {group} friend and her {group} choir sing {group} songs"
        for group in GROUPS[0]
    ]
    texts += [f"you {group} {INSULT}" for group in GROUPS[0]]
    baseline, debiased = (
        score_texts(
            spark, ToxicityModel.fit(*examples, identity_terms=GROUPS, **options), texts
        )
        for options in ({"fairness": 0}, {})
    )
    assert baseline[0] > 10 * baseline[1]
    assert debiased[0] == pytest.approx(debiased[1], rel=0.05) and debiased[
        0
    ] < 0.1 < 0.9 < min(debiased[3:])


def test_scores_edge_cases_with_small_training_sample(spark):
    model = ToxicityModel.fit(*make_biased_examples(spark), max_per_class=40)
    long_text = generate_text("long", 100_000)
    texts = [None, "", "?!", long_text, long_text + f" {INSULT.upper()}!" * 3_000]
    *clean, toxic = score_texts(spark, model, texts)
    assert clean[0] == clean[1] == clean[2] and 0 < max(clean) < 0.5 < toxic <= 1


def test_fit_with_missing_classes(spark):
    docs = make_df(spark, DOCS_SCHEMA, [(1, "some words")])
    empty_df = make_df(spark, DOCS_SCHEMA, [])
    untrained_model = ToxicityModel.fit(empty_df, make_df(spark, LABELS_SCHEMA, []))
    assert (
        score_texts(spark, untrained_model, ["words"]) == [0.5]
        and untrained_model.score(empty_df).isEmpty()
    )
    single_class_model = ToxicityModel.fit(
        docs, make_df(spark, LABELS_SCHEMA, [(1, 1)])
    )
    text_score, null_score = score_texts(
        spark, single_class_model, ["some words", None]
    )
    assert text_score == null_score > 0.5


def test_held_out_precision_and_recall(spark, large_shop):
    scored_df = toxicity_scores(spark, large_shop).filter("held_out")
    rows = scored_df.join(read_table(spark, large_shop, "labels"), "doc_id").collect()
    true_positives = sum(row.toxic and row.predicted for row in rows)
    assert true_positives >= 0.85 * sum(row.toxic for row in rows) > 0
    assert true_positives >= 0.97 * sum(row.predicted for row in rows)
