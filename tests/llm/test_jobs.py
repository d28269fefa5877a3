"""Tests for the built-in jobs and the corpus pipeline on a synthetic corpus, empty tables and sample data."""

import hashlib
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from searoom.llm import jobs
from searoom.llm.tables import TABLE_SCHEMAS
from tests.building import to_arrow_table
from tests.llm.building import DOCUMENTS_SCHEMA, make_edge_case_rows, generate_text

JOBS = [
    jobs.passage_dedup,
    jobs.source_mix,
    jobs.simhash_groups,
    jobs.quality_scores,
    jobs.quality_verdicts,
    jobs.personal_data_scan,
    jobs.licence_scan,
    jobs.secret_scan,
    jobs.benchmark_overlap,
]
QUESTION = generate_text(25, 77)
# The email address and credential are fake test values.
INJECTED_DOCS = {
    100: "spam " * 100,
    101: generate_text(900, 1),
    102: generate_text(900, 1) + " more",
    103: f"{generate_text(150, 103)} {QUESTION}",
    104: f"password = hunter2hunter2 {generate_text(150, 104)}",
    105: f"me@example.org Licensed under CC BY-NC 4.0 or the MIT License {generate_text(150, 105)}",
}


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def write_corpus(data_dir, documents, benchmark_items):
    pq.write_table(
        to_arrow_table(documents, f"{DOCUMENTS_SCHEMA}, key STRING, epoch INT"),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        to_arrow_table(benchmark_items, "item_id BIGINT, text STRING"),
        data_dir / "benchmark.parquet",
    )
    pq.write_table(
        to_arrow_table([], "doc_id BIGINT, quality INT"), data_dir / "labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("stages")


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, output):
    """Run all jobs concurrently, since a small job spends most of its time in single-threaded query planning."""
    texts = [
        *((doc_id, generate_text(150, 200 + doc_id)) for doc_id in range(40)),
        *INJECTED_DOCS.items(),
        *make_edge_case_rows(),
    ]
    sources = ["a", "b", None]
    documents = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": sources[(doc_id or 0) % 3],
            "key": "k",
        }
        for doc_id, text in texts
    ]
    benchmark_items = [{"item_id": item_id, "text": QUESTION} for item_id in (9, 10)]
    data_dirs = {
        "planted": write_corpus(
            tmp_path_factory.mktemp("planted"), documents, benchmark_items
        ),
        "empty": write_corpus(tmp_path_factory.mktemp("empty"), [], []),
    }

    def run_job(job, dataset):
        extra_args = [str(output / dataset)] if job is corpus_pipeline.run else []
        return job(spark, data_dirs[dataset], *extra_args).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {
            (job, dataset): pool.submit(run_job, job, dataset)
            for job in (corpus_pipeline.run, *JOBS)
            for dataset in data_dirs
        }


@pytest.mark.parametrize("job", JOBS)
def test_job_returns_one_row_per_input_row(results, job):
    populated, empty = (
        results[job, dataset].result() for dataset in ("planted", "empty")
    )
    assert Counter(populated["doc_id"].to_pylist()) == Counter(
        [*range(40), *INJECTED_DOCS, *(doc_id for doc_id, _ in make_edge_case_rows())]
    )
    assert (empty.num_rows, empty.schema.names, empty.schema.types) == (
        0,
        populated.schema.names,
        populated.schema.types,
    )


@pytest.mark.parametrize(
    "job, doc, expected",
    [
        (
            jobs.personal_data_scan,
            105,
            {"n_email": 1, "n_ip": 0, "base_sha256": sha256_hex("email:0:14")},
        ),
        (
            jobs.personal_data_scan,
            900,
            {"n_email": 0, "base_sha256": sha256_hex(""), "spans": ""},
        ),
        (
            jobs.licence_scan,
            105,
            {"n_base": 2, "first_word": 5, "last_word": 12, "base_labels": "cc-by,mit"},
        ),
        (
            jobs.licence_scan,
            900,
            {"n_words": 0, "first_word": None, "labels": "", "score": 0.0},
        ),
        (jobs.quality_scores, 901, {"score": 0.5, "predicted": 1}),
        (
            jobs.secret_scan,
            104,
            {
                "n_assign": 1,
                "base_sha256": sha256_hex("assign:0:25"),
                "spans": "assign:0:25",
            },
        ),
        (
            jobs.quality_verdicts,
            100,
            {"n_words": 100, "n_repeat_words": 100, "base_failed": True, "kept": False},
        ),
        (jobs.simhash_groups, 102, {"component_id": 101}),
        (jobs.simhash_groups, 902, {"fingerprint": "0" * 16, "component_id": 900}),
        (
            jobs.benchmark_overlap,
            103,
            {"n_hit": 25, "n_items": 2, "items_sha256": sha256_hex("10,9")},
        ),
        (
            jobs.benchmark_overlap,
            900,
            {"n_words": 0, "items_sha256": sha256_hex(""), "contaminated": False},
        ),
        (
            jobs.passage_dedup,
            101,
            {
                "has_repeat": True,
                "removed_chars": 0,
                "shared_chars": len(INJECTED_DOCS[101]),
            },
        ),
        (
            jobs.passage_dedup,
            102,
            {"n_removed": 1, "source_ids": [101], "text": " more"},
        ),
        (
            jobs.passage_dedup,
            900,
            {"has_repeat": False, "removed_chars": 0, "source_ids": [], "text": None},
        ),
    ],
)
def test_job_returns_expected_values_for_injected_documents(
    results, job, doc, expected
):
    (row,) = (
        row
        for row in results[job, "planted"].result().to_pylist()
        if row["doc_id"] == doc
    )
    assert {column: row[column] for column in expected} == expected


def test_pipeline_applies_each_stage(results, output):
    mixed_rows = results[corpus_pipeline.run, "planted"].result().to_pylist()
    stages = [
        pq.read_table(output / "planted" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        stage.column_names == list(TABLE_SCHEMAS["documents"]) for stage in stages
    )
    filtered, deduplicated, decontaminated, redacted = (
        Counter(stage["doc_id"].to_pylist()) for stage in stages
    )
    assert set(filtered) == {
        *range(40),
        101,
        102,
        103,
        104,
        105,
        905,
        906,
        907,
        None,
        -(2**63),
    }
    assert (filtered - deduplicated, deduplicated - decontaminated, redacted) == (
        Counter({102: 1, 906: 2}),
        Counter({103: 1}),
        decontaminated,
    )

    rows = stages[-1].to_pylist()
    assert [row["text"] for row in rows if row["doc_id"] == 104] == [
        f"[SECRET] {generate_text(150, 104)}"
    ]
    assert all(row["n_chars"] == len(row["text"]) for row in rows + mixed_rows)
    assert sum(row["taken"] for row in mixed_rows) == pytest.approx(
        sum(len(row["text"].split()) for row in rows), abs=2
    )
    assert max(row["epoch"] for row in mixed_rows) == 2
    assert results[corpus_pipeline.run, "empty"].result().num_rows == 0


def test_quality_classifier_is_accurate_on_holdout_set(spark, tables):
    scored_rows = (
        jobs.quality_scores(spark, tables)
        .join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored_rows
    )
    for quality in (0, 1):
        is_correct = [
            row.predicted == quality
            for row in scored_rows
            if row.held_out and row.quality == quality
        ]
        assert sum(is_correct) > 0.9 * len(is_correct)
