from hashlib import sha256

import corpus_pipeline
from tests.comparison import assert_same_rows, rows
from tests.llm.corpus import (
    mutate_text,
    make_dataframe,
    generate_text,
    read_stored_rows,
    write_corpus,
)
from tests.llm.test_toxicity import DOCUMENTS, LABELS, generate_toxic_text
from tests.test_task_failures import inject_first_attempt_failure
from trawlwatch.sources.scratch import materialize

CLEAN = [doc_id for doc_id, toxic in LABELS if not toxic]
INJECTED_DOCUMENTS = [
    (1001, generate_toxic_text(1001)),
    (1002, generate_text(1).replace(" ", "", 1)),
    (1003, mutate_text(generate_text(2), seed=1, changes=1)),
]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    documents = [
        (*row, f"source {row[0] % 3}") for row in DOCUMENTS + INJECTED_DOCUMENTS
    ]
    corpus_dir = write_corpus(tmp_path, documents=documents, labels=LABELS)
    docs = make_dataframe(spark, documents)
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == make_dataframe(spark, []).columns
        docs = materialize(stage(spark, docs, corpus_dir))
        stage_outputs[name] = rows(docs)

    def count_words(stage_name: str) -> int:
        return sum(len(row[1].split()) for row in stage_outputs[stage_name])

    assert [row[0] for row in stage_outputs["toxicity"]] == [*CLEAN, 1002, 1003]
    assert [row[0] for row in stage_outputs["exact_dedup"]] == [*CLEAN, 1003]
    assert [row[0] for row in stage_outputs["near_dedup"]] == CLEAN
    assert count_words("source_mix") == 1.5 * count_words("near_dedup")
    digests = [
        (row[0], sha256(row[1].encode()).hexdigest())
        for row in stage_outputs["source_mix"]
    ]
    assert sorted((row[0], row[-1]) for row in stage_outputs["byte_bpe"]) == sorted(
        digests
    )
    assert_same_rows(corpus_pipeline.run(spark, corpus_dir), docs)


def test_edge_case_corpus_output_is_unaffected_by_task_retries(spark, odd_corpus):
    docs = make_dataframe(spark, read_stored_rows(odd_corpus))
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(
            stage(spark, inject_first_attempt_failure(docs.coalesce(2)), odd_corpus)
        )
    assert not docs.isEmpty()
    assert_same_rows(docs, corpus_pipeline.run(spark, odd_corpus))


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
