"""Each stage of the corpus pipeline on small documents made up for the test, with columns that a stage could mistake for its own."""

from __future__ import annotations

import pytest

import corpus_pipeline as pipeline

CLEAN = "the quiet river {0} runs past {1} old mills and {2} green fields before it meets the wide sea near the town {3}"
RUDE = "you {0} zorkface go away with {1} you stupid zorkface"


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(k, CLEAN.format(k, k * 7, k * 13, k * 31)) for k in range(200)] + [(k, RUDE.format(k, k * 3)) for k in range(200, 260)]
    rows += [(300, rows[1][1]), (301, CLEAN.format(2, 14, 26, 62) + " again"), (302, None), (303, "")]
    docs = spark.createDataFrame([(k, text, "s" + str(k % 2), 0.9, "x", 7) for k, text in rows], "doc_id long, text string, source string, toxicity double, component_id string, n_copies int")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(k, int(k >= 200)) for k, _ in rows if k < 260 and k % 3]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, spark.read.parquet(f"{folder}/documents.parquet")


def ids(frame):
    return sorted(r["doc_id"] for r in frame.select("doc_id").collect())


def test_filters_keep_clean_documents_and_all_columns(spark, stored):
    folder, docs = stored
    everything = ids(docs)
    expected = {
        "toxicity": [k for k in everything if not 200 <= k < 260],
        "exact_dedup": [k for k in everything if k not in (300, 303)],
        "near_dedup": None,
    }
    for name, stage in pipeline.STAGES[:3]:
        kept = stage(spark, docs, folder)
        assert kept.schema == docs.schema or kept.columns == docs.columns, name
        if expected[name] is not None:
            assert ids(kept) == expected[name], name


def test_near_copies_keep_one_of_each_group(spark, stored):
    folder, _ = stored
    long = " ".join(f"word{k}" for k in range(100))
    docs = spark.createDataFrame([(5, long), (3, long + " more"), (9, "other " * 3 + long[:300]), (1, "a b c"), (2, None), (4, None)], "doc_id long, text string")
    assert ids(pipeline.drop_near_copies(spark, docs, folder)) == [1, 2, 3, 4, 9]


def test_mixed_documents_keep_their_columns_and_packing_places_every_one(spark, stored):
    folder, docs = stored
    mixed = pipeline.mix_to_weights(spark, docs, folder)
    assert mixed.columns == docs.columns and set(ids(mixed)) <= set(ids(docs))
    assert set(ids(pipeline.pack(spark, docs, folder))) == set(ids(docs))
