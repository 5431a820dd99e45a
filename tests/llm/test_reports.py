"""Test the reports and the corpus pipeline on sample data."""

from __future__ import annotations

import random
from collections import Counter
from functools import partial
from hashlib import sha256
from math import log10
from zlib import crc32

import numpy as np
import pytest

import corpus_pipeline
from beaconry.llm import queries
from beaconry.plans.concurrency import run_jobs
from beaconry.storage.scratch import stage
from tests.llm import test_jaccard, test_substring_dedup
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    split_lowercase_words,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.test_quality import reference_counts
from tests.llm.test_secret_scan import reference_scan
from tests.llm.test_tokens import library
from tests.support import (
    assert_same_rows,
    run_sql,
    get_sample_data_dir,
    read_sample_table,
)

SCALE = "sf0.001"
REPORTS = (
    queries.near_duplicate_report,
    queries.language_model_report,
    queries.repeat_report,
    queries.line_dedup_report,
    queries.contamination_report,
    queries.secret_report,
    queries.quality_report,
    queries.token_report,
    queries.packing_report,
)


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in read_sample_table("documents", SCALE).to_pylist()
    }


@pytest.fixture(scope="module")
def reports(spark) -> dict:
    """Collect the rows of all reports concurrently, since a single report leaves most cores idle."""
    data_dir = get_sample_data_dir(SCALE)
    return run_jobs(
        spark,
        {
            report: lambda report=report: report(spark, data_dir).collect()
            for report in REPORTS
        },
    )


def index_by_doc_id(rows, n_columns: int) -> dict:
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: tuple(row[1 : 1 + n_columns]) for row in rows}


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (queries.quality_report, "quality_verdicts"),
        (queries.line_dedup_report, "texts_without_repeated_lines"),
        (queries.near_duplicate_report, "near_duplicate_families"),
        (queries.contamination_report, "benchmark_leaks"),
    ],
)
def test_report_matches_reference_sql(spark, report, statement):
    data_dir = get_sample_data_dir("sf0.01")
    assert_same_rows(
        report(spark, data_dir), run_sql(queries.load_report_sql(statement), data_dir)
    )


def test_quality(reports, texts):
    counts = {doc_id: reference_counts(text) for doc_id, text in texts.items()}
    expected = {
        doc_id: (*n, n[0] < 10 or 100 * n[4] > 20 * n[0])
        for doc_id, n in counts.items()
    }
    assert index_by_doc_id(reports[queries.quality_report], 6) == expected
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_sample_table("labels", SCALE).to_pylist()
    }
    agreement = [
        row.kept == labels[row.doc_id]
        for row in reports[queries.quality_report]
        if row.doc_id in labels
    ]
    assert np.mean(agreement) > 0.9


def test_secrets(reports, texts):
    def build_expected_row(spans: list) -> tuple:
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        return (
            *map(serialized.count, ("assign", "access", "hex")),
            sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    actual = index_by_doc_id(reports[queries.secret_report], 5)
    assert actual == {
        doc_id: build_expected_row(reference_scan(text, whole_matches=True))
        for doc_id, text in texts.items()
    }


def test_secret_assignment_span_starts_at_keyword(spark, tmp_path):
    # These credentials are fake.
    rows = [
        (1, f'😀 Token = "{"0f" * 12}"'),
        (2, f"api_key:AKIA{'Z' * 16} secret=short"),
        (3, None),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = {
        1: (1, 0, 1, "assign:2:35,hex:11:35"),
        2: (1, 1, 0, "assign:0:28,access:8:28"),
        3: (0, 0, 0, ""),
    }
    assert index_by_doc_id(
        queries.secret_report(spark, str(tmp_path)).collect(), 5
    ) == {
        doc_id: (*counts, sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (*counts, spans) in expected.items()
    }


def test_substring_dedup(reports, texts):
    assert index_by_doc_id(reports[queries.repeat_report], 4) == {
        doc_id: (
            len(text.encode()),
            len(text.encode()) - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, retained_bytes) in test_substring_dedup.brute_force(
            list(texts.items()), 400
        ).items()
    }
    repeated_positions = test_substring_dedup.flag_repeated_words(
        list(texts.items()), 51
    )
    for row in reports[queries.repeat_report]:
        assert row.n_repeated_words == len(
            repeated_positions[row.doc_id, texts[row.doc_id]]
        )
        assert row.has_repeats == (row.n_removed + row.n_repeated_words > 0)
        assert (row.text == texts[row.doc_id]) == (row.n_repeated_words == 0)


def test_near_duplicates(reports, texts):
    expected = test_jaccard.brute_force(list(texts.items()), 3, 90)
    assert index_by_doc_id(reports[queries.near_duplicate_report], 3) == {
        row[0]: values for row, values in expected.items()
    }


def test_line_dedup_leaves_no_duplicate_lines(reports, texts):
    rows = reports[queries.line_dedup_report]
    retained_lines = [
        line for row in rows for line in row.text.split("\n") if line.strip()
    ]
    n_lines = sum(
        bool(line.strip()) for text in texts.values() for line in text.split("\n")
    )
    assert (
        len(set(retained_lines))
        == len(retained_lines)
        == n_lines - sum(row.n_exact_lines + row.n_near_lines for row in rows)
    )


def test_contamination(reports, texts):
    benchmark_items = read_sample_table("benchmark", SCALE)["text"].to_pylist()
    expected = {
        doc_id: (any(item in text for item in benchmark_items),)
        for doc_id, text in texts.items()
    }
    assert index_by_doc_id(reports[queries.contamination_report], 1) == expected


def test_language_model(reports, texts):
    tokens = {
        doc_id: [*split_lowercase_words(text), " end"] for doc_id, text in texts.items()
    }
    held_out = {doc_id: crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    counts = Counter(
        token for doc_id in texts if not held_out[doc_id] for token in tokens[doc_id]
    )
    total = counts.total()

    def build_expected_row(doc_id: int) -> tuple:
        frequencies = [counts[token] for token in tokens[doc_id]]
        score = sum(
            log10((count + 1) / (total + len(counts) + 1)) for count in frequencies
        )
        return (
            held_out[doc_id],
            len(frequencies),
            sum(map(bool, frequencies)),
            total,
            pytest.approx(score),
        )

    rows = reports[queries.language_model_report]
    assert index_by_doc_id(rows, 5) == {
        doc_id: build_expected_row(doc_id) for doc_id in texts
    }
    assert (
        sum(row.base_score for row in rows if row.held_out)
        < sum(row.score for row in rows if row.held_out)
        < 0
    )


def test_token_counts(reports, texts):
    lengths = {
        doc_id: len(library(queries.COUNTING_TOKENIZER)(text))
        for doc_id, text in texts.items()
    }
    expected = {
        doc_id: (len(texts[doc_id].encode()), length, length > 4096)
        for doc_id, length in lengths.items()
    }
    assert index_by_doc_id(reports[queries.token_report], 3) == expected


def test_packing(reports, texts):
    token_ids = {
        doc_id: np.array([*library(queries.PACKING_TOKENIZER)(text), 0], "<u4")
        for doc_id, text in texts.items()
    }
    chunks = reports[queries.packing_report]
    assert sum(chunk.length for chunk in chunks) == sum(map(len, token_ids.values()))
    assert all(
        chunk.ids_crc32 == crc32(token_ids[chunk.doc_id][chunk.start :][: chunk.length])
        for chunk in chunks
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(5)
    clean_text = generate_text(rng, 200)
    other_text = generate_text(rng, 50)
    footer = generate_text(rng, 12)
    benchmark_text = generate_text(rng, 20)
    rows = [
        (1, f"{clean_text}\n{footer}"),
        (2, "spam " * 50),
        (3, f"{other_text}\n{apply_random_edits(rng, footer, 1)}"),
        (4, f"{clean_text}\n{footer}"),
        (5, f"Two more {clean_text}"),
        (6, f"{generate_text(rng, 100)} {benchmark_text}"),
        *make_edge_case_rows(),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    documents(spark, [(1, benchmark_text)], []).toDF("item_id", "text").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    expected_rows = [
        rows[0],
        (3, other_text),
        *{
            row
            for row in make_edge_case_rows()
            if len(split_lowercase_words(row[1])) >= 10
        },
    ]
    packed = (
        corpus_pipeline.run(spark, str(tmp_path))
        .filter("start = 0")
        .select("doc_id", "doc_tokens")
        .collect()
    )
    assert Counter(map(tuple, packed)) == Counter(
        (doc_id, len(library(queries.PACKING_TOKENIZER)(text)) + 1)
        for doc_id, text in expected_rows
    )


def test_each_stage_handles_edge_cases_in_isolation(spark, tmp_path):
    line = generate_text(random.Random(6), 12)
    rows = [(1, line), (2, f"{line}\nonly a stub is left"), *make_edge_case_rows()]
    documents(spark, [(1, line), (2, None)], []).toDF("item_id", "text").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    docs = documents(spark, rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    def run_stage(stage_fn) -> list:
        return stage_fn(spark, docs, str(tmp_path)).collect()

    results = run_jobs(
        spark,
        {
            name: partial(run_stage, stage_fn)
            for name, stage_fn in corpus_pipeline.STAGES
        },
    )

    assert Counter(
        chunk.doc_id for chunk in results.pop("packing") if chunk.start == 0
    ) == Counter(doc_id for doc_id, _ in rows)
    valid_length_rows = Counter(
        row for row in rows if len(split_lowercase_words(row[1])) >= 10
    )
    assert {
        name: Counter(row[:2] for row in output_rows)
        for name, output_rows in results.items()
    } == {
        "quality_rules": valid_length_rows,
        "line_dedup": valid_length_rows - Counter([rows[1]]),
        "near_duplicates": Counter(set(rows) - {(9005, "oNE")}),
        "decontamination": Counter(rows[2:]),
    }
    assert all(
        list(row[2:]) == docs.columns[2:]
        for output_rows in results.values()
        for row in output_rows
    )


def test_removes_near_duplicates_made_dissimilar_by_line_dedup(spark, tmp_path):
    rng, rows = random.Random(7), []
    for cluster_id in range(0, 100, 10):
        lines = [generate_text(rng, 50) for _ in range(6)]
        rows.append((cluster_id, "\n".join(lines)))
        rows += [
            (cluster_id + n, rows[-1][1].replace(lines[n], f"well then {lines[n]}"))
            for n in (1, 2, 3)
        ]
    unique_text = generate_text(rng, 80)
    unrelated_row = (201, generate_text(rng, 80))
    rows.append((200, f"{lines[0]}\n{unique_text}"))
    # The source table has a different text with the same doc_id as unrelated_row, which must not affect that row.
    documents(spark, [*rows, (201, rows[0][1])]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    line_deduped_df = stage(
        corpus_pipeline.remove_repeated_lines(
            spark, documents(spark, [*rows, unrelated_row]), str(tmp_path)
        )
    )
    line_deduped_rows = [row[:2] for row in line_deduped_df.collect()]
    assert [
        size
        for _, _, size in test_jaccard.brute_force(line_deduped_rows, 5, 80).values()
    ] == [1] * 42

    result = corpus_pipeline.keep_one_of_near_duplicates(
        spark, line_deduped_df, str(tmp_path)
    )
    assert result.columns == line_deduped_df.columns
    assert sorted(row[:2] for row in result.collect()) == [
        *rows[:40:4],
        (200, unique_text),
        unrelated_row,
    ]


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    documents(spark, [], []).toDF("item_id", "text").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
