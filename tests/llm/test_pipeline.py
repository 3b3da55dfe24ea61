"""Test that each corpus pipeline stage takes effect, keeps clean documents, and handles edge cases and empty input."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq

import corpus_pipeline
from feedtrace.llm import queries
from feedtrace.workspace import materialize, get_shared_folder
from tests.llm.corpora import (
    make_shared_passage_rows,
    documents,
    replace_random_words,
    generate_text,
    collect_row_counts,
)

COLUMNS = ", lang string, source string, n_chars long"


def run_stages(spark, folder: Path, rows: list[tuple], num_stages: int = 5) -> list:
    results = [documents(spark, rows, COLUMNS)]
    results[0].write.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:num_stages]:
        results.append(materialize(stage(spark, results[-1], str(folder))))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    return results[1:]


def test_each_stage_processes_previous_stage_output(spark, odd_rows, tmp_path):
    rng = random.Random(11)
    footer = generate_text(rng, 12)
    body = generate_text(rng, 40)
    rewrapped_words = generate_text(rng, 120).split()
    injected_rows = [
        (500, f"{generate_text(rng, 40)}\n{footer}"),
        (501, f"{body}\n{footer.upper()}!"),
        (502, footer),
        (503, " ".join(rewrapped_words)),
        (
            504,
            "\n".join(
                " ".join(rewrapped_words[start : start + 10])
                for start in range(0, 120, 10)
            ),
        ),
        (505, "0 1 2 3 !!!"),
    ]
    rows = [
        (i, text, "xx", f"s{(i or 0) % 2}", len(text or ""))
        for i, text in odd_rows + injected_rows
    ]
    rows.append((506, generate_text(rng, 50), None, None, None))
    identified_df, line_deduped_df, deduped_df, mixed_df, encoded_df = run_stages(
        spark, tmp_path, rows
    )

    def get_injected_ids(df) -> list[int]:
        return sorted(row.doc_id for row in df.filter("doc_id >= 500").collect())

    assert get_injected_ids(identified_df) == [500, 501, 502, 503, 504, 506]
    assert get_injected_ids(line_deduped_df) == [500, 501, 503, 504, 506]
    assert line_deduped_df.filter("doc_id = 501").select("text", "n_chars").first() == (
        body,
        len(body),
    )
    assert get_injected_ids(deduped_df) == [500, 501, 503, 506]
    assert deduped_df.filter("doc_id BETWEEN 0 AND 19").count() == 20
    assert (
        set(collect_row_counts(mixed_df)) <= set(collect_row_counts(deduped_df))
        and max(collect_row_counts(mixed_df).values()) == 2
    )
    assert collect_row_counts(
        encoded_df.filter("is_lossless AND n_tokens > 0").select("doc_id")
    ) == collect_row_counts(mixed_df.select("doc_id"))
    planned_rows = (
        queries.plan_standard_mix(deduped_df)
        .documents(deduped_df, "words_before")
        .orderBy("words_before")
        .collect()
    )
    assert sorted(encoded_df.select("position", "doc_id").collect()) == list(
        enumerate(row.doc_id for row in planned_rows)
    )


def test_near_duplicates_with_edited_or_rewritten_lines_are_removed_before_mixing(
    spark, tmp_path
):
    # The document and its edited copy are synthetic test data.
    rng = random.Random(12)
    lines = [generate_text(rng, rng.randint(8, 14)) for _ in range(60)]
    edited_lines = [
        replace_random_words(rng, line, 1) if index % 10 == 0 else line
        for index, line in enumerate(lines)
    ]
    rewritten_lines = [*lines[:30], generate_text(rng, 12), *lines[31:]]
    texts = [
        *map("\n".join, (lines, edited_lines, rewritten_lines)),
        *(generate_text(rng, 80) for _ in range(10)),
    ]
    results = run_stages(
        spark,
        tmp_path,
        [(i, text, "xx", "s0", len(text)) for i, text in enumerate(texts)],
        3,
    )
    identified, line_deduped, deduped = (
        {row.doc_id: row.text for row in df.collect()} for df in results
    )
    assert (
        identified == dict(enumerate(texts)) and line_deduped[2] == rewritten_lines[30]
    )
    assert deduped == {i: text for i, text in enumerate(texts) if i not in (1, 2)}


def test_line_dedup_drops_near_duplicates_when_many_documents_share_a_passage(
    spark, tmp_path
):
    docs_df = documents(
        spark,
        [(i, text, "xx", "s0", len(text)) for i, text in make_shared_passage_rows()],
        COLUMNS,
    )
    retained_ids = {
        row.doc_id
        for row in corpus_pipeline.remove_repeated_lines(
            spark, docs_df, str(tmp_path)
        ).collect()
    }
    assert retained_ids >= set(range(120)) and len(retained_ids) <= 125


def test_all_stages_handle_empty_input(spark, tmp_path):
    assert all(result.isEmpty() for result in run_stages(spark, tmp_path, []))


def test_cli_writes_encoded_mix_and_cleans_up_intermediate_data(
    spark, sample_dir, tmp_path
):
    workspace_dir = Path(get_shared_folder(spark), "feedtrace")
    paths_before = set(workspace_dir.glob("*"))
    corpus_pipeline.main(["--tables", sample_dir, "--output", f"{tmp_path}/mix"])
    assert set(workspace_dir.glob("*")) == paths_before
    result_df = spark.read.parquet(f"{tmp_path}/mix")
    doc_counts = Counter(
        row.doc_id for row in result_df.filter("is_lossless").collect()
    )
    assert (
        doc_counts.total() == result_df.count()
        and len(doc_counts) > 100
        and set(doc_counts.values()) == {1, 2}
    )
    assert pq.read_table(tmp_path / "mix")["position"].to_pylist() == list(
        range(doc_counts.total())
    )
