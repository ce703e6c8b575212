"""End-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reelrank.llm.frames import checkpoint_table
from reelrank.llm.token_files import read_token_files
from tests.llm import brute_force
from tests.llm.corpus import table_rows
from tests.support import assert_rows_equal, collect_sorted


def stage_results(spark, folder) -> list[list[tuple]]:
    """Run the stages in order and return the input rows followed by each stage's output rows."""
    dfs = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, run_stage in corpus_pipeline.STAGES:
        assert dfs[-1].dtypes == dfs[0].dtypes
        dfs.append(checkpoint_table(run_stage(spark, dfs[-1], str(folder))))
    return [collect_sorted(df) for df in dfs]


def test_each_stage_transforms_previous_stage_output(spark, data_root, tokenizer_dir):
    folder = data_root / "sf0.001"
    docs, filtered, deduplicated, decontaminated, mixed, tokens = stage_results(
        spark, folder
    )
    assert set(filtered) <= set(docs) and len(filtered) >= 0.98 * len(docs)

    components = brute_force.near_duplicate_components(
        {row[0]: row[1] for row in filtered}, 5, 80
    )
    assert (
        deduplicated
        == [row for row in filtered if components[row[0]] == row[0]]
        != filtered
    )

    items = table_rows(folder, "benchmark", "item_id", "text")
    hits = [brute_force.benchmark_hits(row[1], items) for row in deduplicated]
    assert decontaminated == [
        row
        for row, (n_words, n_hit, _) in zip(deduplicated, hits)
        if not n_hit or 20 * n_hit < n_words
    ]

    sizes = [
        sum(len(brute_force.whitespace_tokens(row[1])) for row in rows)
        for rows in (decontaminated, mixed)
    ]
    assert set(mixed) < set(decontaminated) and max(Counter(mixed).values()) == 2
    assert sizes[1] == pytest.approx(1.5 * sizes[0], rel=0.1)

    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "word_bpe_49k.json"))
    expected = [
        (row[0], *brute_force.token_summary(tokenizer, row[1])) for row in mixed
    ]
    assert_rows_equal(
        [(doc_id, n_tokens, checksum) for doc_id, _, n_tokens, checksum in tokens],
        expected,
    )


def test_all_stages_handle_edge_case_rows(spark, odd_corpus):
    results = stage_results(spark, odd_corpus)
    _, filtered, deduplicated, decontaminated, mixed, tokens = (
        [row[0] for row in rows] for rows in results
    )
    assert filtered == [None, None, 3, 3, 3, 4, 5, 6, 8, 9, 10, 11, 12, 2**63 - 1]
    assert deduplicated == [None, 3, 3, 5, 8, 9, 10, 12, 2**63 - 1]
    assert decontaminated == [3, 8, 9, 10, 12, 2**63 - 1]
    assert set(mixed) <= set(decontaminated) and tokens == mixed


def test_empty_corpus_produces_empty_shards(spark, empty_corpus, tmp_path):
    assert corpus_pipeline.run(spark, str(empty_corpus), str(tmp_path)).count() == 0
    assert read_token_files(spark, str(tmp_path)).count() == 0
