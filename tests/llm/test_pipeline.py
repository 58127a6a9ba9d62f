"""Stages of the corpus pipeline."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tarmac.sources.tables import write_table


def test_documents_without_any_language_label_stay(spark):
    # Made-up texts; only those without a letter may go.
    texts = ["Some words.", "\u00e9", "\u6587", "12 + 3", "", None]
    docs = spark.createDataFrame([(i, text, None) for i, text in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns and sorted(row.doc_id for row in kept.collect()) == [0, 1, 2]


def test_all_stages_in_a_row(spark, tmp_path):
    """Made-up documents: copies, near copies, repeated rows, clashing columns, and texts that are null, empty or very long."""
    rng = random.Random(0)
    syllables = {"en": ["the", "ing", "wor", "tha"], "de": ["sch", "und", "ein", "ber"]}
    texts = [(" ".join(rng.choice(syllables[lang]) + rng.choice(syllables[lang]) + str(rng.randint(0, 9)) for _ in range(200)), lang)
             for lang in rng.choices(["en", "de"], k=60)]
    near = texts[1][0].rsplit(" ", 1)[0]
    rows = [(i, text, lang, f"s{i % 3}") for i, (text, lang) in enumerate(texts)]
    rows += [(100, texts[0][0].upper(), "en", "s1"), (101, near, None, None), (7, texts[7][0], texts[7][1], "s1"),
             (102, None, "en", "s0"), (103, "", "en", "s0"), (104, "12 + 3", "en", "s0"), (105, "wording the " * 20_000, None, None)]
    docs = spark.createDataFrame([(*row, i, "x") for i, row in enumerate(rows)], "doc_id long, text string, lang string, source string, _id int, row string")
    write_table(docs, f"{tmp_path}/documents.parquet")
    kept = docs
    ids = []
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
        ids.append(sorted(row.doc_id for row in kept.select("doc_id").collect()))
    everything = [*range(60), 7, 100, 101, 105]
    assert ids[0] == sorted(everything)
    assert ids[1] == sorted({*everything} - {0})
    assert ids[2] == sorted({*everything} - {0, 101})
    assert set(ids[3]) <= set(ids[2])
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {row.doc_id for row in packed.select("doc_id").collect()} == set(ids[3])
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0


def test_no_documents(spark, tmp_path):
    write_table(spark.createDataFrame([], "doc_id long, text string, lang string, source string"), f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
