"""End-to-end tests for the corpus pipeline on synthetic documents."""

import pyarrow.parquet as pq

import corpus_pipeline
from clicksieve.llm.lattice import Vocabulary
from tests.build import make_arrow_table
from tests.llm.texts import (
    DOCS_SCHEMA,
    make_df_with_colliding_columns,
    replace_random_words,
    generate_text,
    check_and_drop_colliding_columns,
)

DOCUMENTS_SCHEMA = f"{DOCS_SCHEMA}, lang string, source string, n_chars bigint"
ITEM = generate_text("item", 25)


def run_pipeline(spark, folder, rows):
    make_df_with_colliding_columns(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        f"{folder}/documents.parquet"
    )
    benchmark = make_arrow_table(
        "item_id bigint, text string", [(1, ITEM), (None, None)]
    )
    pq.write_table(benchmark, f"{folder}/benchmark.parquet")
    return check_and_drop_colliding_columns(corpus_pipeline.run(spark, folder))


def test_pipeline_applies_every_stage(spark, folder):
    passage = generate_text("passage", 70)
    original = generate_text("original", 200)
    clean = {
        1: original,
        2: f"a{passage}a",
        3: generate_text("long", 40_000),
        None: generate_text("no id", 50),
    }
    dropped = {
        10: None,
        11: "",
        12: "12 34",
        13: original,
        14: replace_random_words(original, 0, 2),
    }
    dropped[15] = f"{generate_text('leak', 300)} {ITEM}"
    prefix = generate_text("before", 60) + "<"
    suffix = ">" + generate_text("after", 60)
    texts = [
        *clean.items(),
        *dropped.items(),
        (20, prefix + passage + suffix),
        (1, original),
    ]
    rows = run_pipeline(
        spark,
        folder,
        [(doc_id, text, doc_id and "xx", None, 0) for doc_id, text in texts],
    )

    model = Vocabulary.load().model
    expected = clean | {20: prefix + suffix}
    assert len(rows) == len(expected)
    assert {row["doc_id"]: model.decode(row["ids"]) for row in rows} == expected
    assert all(
        row["round_trip"] and row["n_chars"] == len(expected[row["doc_id"]])
        for row in rows
    )


def test_empty_input(spark, folder):
    assert run_pipeline(spark, folder, []) == []
