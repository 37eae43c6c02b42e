"""Test the built-in corpus jobs on the supplied tables against plain Python references."""

import hashlib
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfscope.llm import jobs
from tests.llm import test_jaccard, test_neighbours, test_repeats
from tests.support import get_dataset_dir, collect_sorted_tuples

DATA_DIR = get_dataset_dir("sf0.01")

# The leading columns of each job's result.
EXPECTED_SCHEMAS = {
    jobs.nearest_neighbours: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    jobs.license_families: "doc_id:bigint,family:string,probability:double,families:array<string>",
    jobs.near_duplicate_classes: "doc_id:bigint,class_id:bigint,n_links:bigint",
    jobs.benchmark_contamination: "doc_id:bigint,contaminated:boolean,n_items:bigint",
    jobs.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    jobs.piece_ids: "doc_id:bigint,ids:array<int>,n_tokens:bigint,round_trip:boolean",
    jobs.token_counts: "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    jobs.repeated_passages: (
        "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string"
    ),
    jobs.balanced_shards: (
        "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,"
        "grown_shard:int"
    ),
    jobs.secret_findings: (
        "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string"
    ),
}


def supplied(table_name, column):
    arrow_table = pq.read_table(f"{DATA_DIR}/{table_name}.parquet")
    return dict(
        sorted(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))
    )


@pytest.fixture(scope="module")
def texts():
    return supplied("documents", "text")


@pytest.fixture(scope="module")
def result(spark):
    """Yield a getter for a job's rows. Jobs run concurrently because each leaves most cores idle."""

    def run_job(job):
        df = job(spark, DATA_DIR)
        assert df.schema.simpleString().startswith(f"struct<{EXPECTED_SCHEMAS[job]}")
        return collect_sorted_tuples(df)

    with ThreadPoolExecutor(4) as pool:
        futures = {job: pool.submit(run_job, job) for job in EXPECTED_SCHEMAS}
        yield lambda job: futures[job].result()


def test_benchmark_contamination(result, texts):
    items = [item.lower() for item in supplied("benchmark", "text").values()]
    counts = {
        doc_id: sum(item in text.lower() for item in items)
        for doc_id, text in texts.items()
    }
    expected = [(doc_id, count > 0, count) for doc_id, count in counts.items()]
    assert [row[:3] for row in result(jobs.benchmark_contamination)] == expected


def test_quality_scores(result, texts):
    rows = result(jobs.quality_scores)
    labels = supplied("labels", "quality")
    assert [row[:2] for row in rows] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 5 == 0) for doc_id in texts
    ]
    assert all(predicted == (score >= 0.3) for *_, score, predicted in rows)
    correct = [
        labels[doc_id] == predicted
        for doc_id, held_out, _, predicted in rows
        if held_out and doc_id in labels
    ]
    assert sum(correct) >= 0.95 * len(correct)


def test_balanced_shards(result, texts):
    rows = result(jobs.balanced_shards)
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(data) + 8, zlib.crc32(data), "rows")
        for doc_id, data in encoded.items()
    ]
    assert [row[:4] for row in rows] == expected
    loads = Counter(row[4] for row in rows)
    assert (
        sorted(loads) == list(range(24))
        and max(loads.values()) - min(loads.values()) <= 1
    )


def test_license_families(result, texts):
    phrases = {
        "Apache": "Apache",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General",
        "MIT": "MIT Lic",
    }
    phrases["proprietary"] = "All rights reserved"
    assert [row[3] for row in result(jobs.license_families)] == [
        tuple(family for family, phrase in phrases.items() if phrase in text)
        for text in texts.values()
    ]


def test_near_duplicate_classes(result, texts):
    assert result(jobs.near_duplicate_classes) == test_jaccard.brute_force(
        list(texts.values())
    )


def test_repeated_passages(result, texts):
    assert result(jobs.repeated_passages) == [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in test_repeats.brute_force(
            texts.items(), 100
        )
    ]


def test_piece_ids(result, texts):
    reference = SentencePieceProcessor(
        model_file=jobs.tokenizer_path(jobs.PIECE_MODEL_FILE)
    )
    encoded = zip(texts, reference.encode(list(texts.values())))
    assert result(jobs.piece_ids) == [
        (doc_id, tuple(ids), len(ids), True) for doc_id, ids in encoded
    ]


def test_nearest_neighbours(result):
    vectors = supplied("embeddings", "embedding")
    queries = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 100 == 0
    }
    assert result(jobs.nearest_neighbours) == test_neighbours.brute_force(
        vectors, queries
    )


def test_token_counts(result, texts):
    reference = Tokenizer.from_file(jobs.tokenizer_path(jobs.BYTE_BPE_FILE))
    counts = [
        len(reference.encode(text, add_special_tokens=False).ids)
        for text in texts.values()
    ]
    assert result(jobs.token_counts) == [
        (doc_id, len(text.encode()), count, count > 1024)
        for (doc_id, text), count in zip(texts.items(), counts)
    ]


def test_secret_findings(result, texts):
    patterns = {
        "assign": r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        "access": r"(AKIA[A-Z0-9]+)",
        "hex": r"([0-9a-f]+)",
    }
    for text, row in zip(texts.values(), result(jobs.secret_findings), strict=True):
        spans = [
            (kind, *match.span())
            for (kind, pattern), min_length in zip(patterns.items(), (6, 20, 24))
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[1]) >= min_length
        ]
        spans_str = ",".join(
            "%s:%d:%d" % span for span in sorted(spans, key=lambda span: span[1])
        )
        counts = [sum(span[0] == kind for span in spans) for kind in patterns]
        assert row[1:6] == (
            *counts,
            hashlib.sha256(spans_str.encode()).hexdigest(),
            spans_str,
        )


def test_secret_findings_span_whole_assignments(spark, documents, tmp_path):
    # These credentials are fake test data.
    cases = [
        ("👢 PassWord' : 'hunter22'", (1, 0, 0), "assign:2:23"),
        ("token=abcde apikey=abcdef", (1, 0, 0), "assign:12:25"),
        (f"secret={'a' * 24}", (1, 0, 1), "assign:0:31,hex:7:31"),
        (
            f"{'0' * 23}api_key=AKIA{'Q' * 16}",
            (1, 1, 1),
            "hex:0:24,assign:23:51,access:31:51",
        ),
        ("token:token: abcdefgh", (0, 0, 0), ""),
        ("", (0, 0, 0), ""),
        (None, (0, 0, 0), ""),
    ]
    documents_df = documents(enumerate(text for text, _, _ in cases))
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_tuples(jobs.secret_findings(spark, str(tmp_path))) == [
        (doc_id, *counts, hashlib.sha256(spans_str.encode()).hexdigest(), spans_str, 0)
        for doc_id, (_, counts, spans_str) in enumerate(cases)
    ]
