"""Test the corpus pipeline. The low-quality text, benchmark item and credential are synthetic."""

import random

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpus import prose, tokenizer_file, words
from tests.support import collect_sorted_tuples

BENCHMARK_TEXT = prose(random.Random(21), 25)


@pytest.fixture
def data_dir(table, tmp_path):
    labels = [(n, n % 2) for n in range(100, 160)]
    table(labels, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    table([(1, BENCHMARK_TEXT)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(
    spark, table, odd_documents, data_dir
):
    rng = random.Random(22)
    texts = {
        n: prose(rng, 200) if n % 2 else "### ".join(words(rng, 200))
        for n in range(100, 170)
    }
    texts[200] = texts[101]
    texts[201] = f"{texts[103]} Two more."
    texts[202] = f"{prose(rng, 80)} {BENCHMARK_TEXT} {prose(rng, 80)}"
    texts[203] = f"{prose(rng, 150)} password=hunter22 end"
    rows = [(n, text, len(text)) for n, text in texts.items()]
    regular_df = table(rows, "doc_id long, text string, n_chars long")
    documents_df = odd_documents.unionByName(regular_df, allowMissingColumns=True)
    documents_df.coalesce(2).write.parquet(f"{data_dir}/documents.parquet")

    encoded_df = corpus_pipeline.run(spark, data_dir, f"{data_dir}/stages")

    stage_dfs = [
        spark.read.parquet(f"{data_dir}/stages/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert [df.dtypes for df in stage_dfs[:-1]] == [documents_df.dtypes] * 4
    id_dfs = [documents_df.select("doc_id"), *(df.select("doc_id") for df in stage_dfs)]
    dropped_ids = [
        [n for (n,) in collect_sorted_tuples(input_df.exceptAll(output_df))]
        for input_df, output_df in zip(id_dfs, id_dfs[1:])
    ]
    assert dropped_ids == [
        list(range(100, 170, 2)),
        [None, 2, 4, 5, 5, 200, 201],
        [202],
        [],
        [],
    ]

    redacted = texts[203].replace("hunter22", "[REDACTED]")
    changed_rows = set(collect_sorted_tuples(stage_dfs[3]["text", "n_chars"])) - set(
        collect_sorted_tuples(stage_dfs[2]["text", "n_chars"])
    )
    assert changed_rows == {(redacted, len(redacted))}
    reference = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    decoded = [
        (n, reference.decode(list(token_ids)))
        for n, token_ids in collect_sorted_tuples(encoded_df["doc_id", "ids"])
    ]
    assert decoded == [
        (n, text or "")
        for n, text in collect_sorted_tuples(stage_dfs[3]["doc_id", "text"])
    ]


def test_empty_corpus_produces_empty_output(spark, documents, data_dir):
    documents([]).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).collect() == []
