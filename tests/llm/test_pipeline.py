from collections import Counter

import pytest

import corpus_pipeline
from tallyfold.sources.staging import stage
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.corpus import documents, prose
from tests.llm.test_toxicity import with_insults

CLEAN_DOCS = [(n, prose(n, 80), "en", f"s{n % 3}") for n in range(200)] + [
    (None, prose(999, 30_000), None, None)
]
TOXIC_DOCS = [(n, with_insults(n), "en", "s0") for n in range(200, 260)]
LOW_QUALITY_DOCS = [
    (n, prose(n, 80).replace(" ", "### "), "en", "s1") for n in range(300, 320)
] + [(320, None), (321, "")]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (400, *CLEAN_DOCS[1][1:]),
    (401, CLEAN_DOCS[2][1] + " more", "en", "s2"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents(
        spark, CLEAN_DOCS + TOXIC_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [
        (row[0], int(row not in LOW_QUALITY_DOCS), int(row in TOXIC_DOCS))
        for row in CLEAN_DOCS + TOXIC_DOCS[::2] + LOW_QUALITY_DOCS[::2]
    ]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_filter_stage_removes_only_its_target_documents(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    for (name, transform), expected in zip(
        corpus_pipeline.STAGES,
        [
            CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS,
            CLEAN_DOCS + DUPLICATE_DOCS,
            CLEAN_DOCS,
        ],
    ):
        docs_df = stage(transform(spark, docs_df, folder), name)
        assert_same_rows(to_tuples(docs_df), to_tuples(documents(spark, expected)))


def test_pipeline_packs_exactly_the_clean_documents(spark, folder, library_ids):
    packed_counts = Counter()
    for piece in corpus_pipeline.run(spark, folder).collect():
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(library_ids(text)) + 1 for doc_id, text, *_ in CLEAN_DOCS
    }


def test_all_stages_handle_empty_input(spark, folder):
    assert all(
        transform(spark, documents(spark, []), folder).isEmpty()
        for _, transform in corpus_pipeline.STAGES
    )
