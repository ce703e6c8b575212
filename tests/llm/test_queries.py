"""Tests for every query on sample data, edge-case rows with conflicting column names, and empty tables."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from tokenizers import Tokenizer

from reelrank.llm import queries, queries_sql
from tests.llm import brute_force
from tests.llm.corpus import table_rows
from tests.support import assert_rows_equal, collect_sorted, run_sql, started_together

pytestmark = pytest.mark.parametrize("corpus", ["sample", "odd", "empty"])


@pytest.fixture(scope="module")
def running(request, spark, corpora):
    items = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["query"], item.callspec.params["corpus"])
        for item in items
    ]
    with started_together(
        lambda case: case[0](spark, str(corpora[case[1]])).toArrow(), cases
    ) as futures:
        yield futures


@pytest.fixture
def result(running, query, corpus):
    return running[query, corpus].result()


@pytest.fixture
def folder(corpora, corpus):
    return corpora[corpus]


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_lines,
        queries.near_duplicate_components,
        queries.benchmark_contamination,
    ],
)
def test_query_matches_reference_sql(query, result, folder):
    expected = run_sql(getattr(queries_sql, query.__name__.upper()), folder)
    assert result.column_names == expected.column_names
    assert collect_sorted(result) == collect_sorted(expected)


@pytest.mark.parametrize("query", [queries.document_languages])
def test_language_id_is_accurate_on_held_out_documents(result, folder, corpus):
    docs = table_rows(folder, "documents", "doc_id", "text", "lang")
    assert_rows_equal(
        [
            (doc_id, held_out, lang == "und")
            for doc_id, held_out, lang, _ in collect_sorted(result)
        ],
        [
            (
                doc_id,
                doc_id is not None and zlib.crc32(b"%d" % doc_id) % 5 == 0,
                not any(map(str.isalpha, text or "")),
            )
            for doc_id, text, _ in docs
        ],
    )
    assert all(0 <= score <= 1 for score in result["score"].to_pylist())
    if corpus == "sample":
        labels = {doc_id: lang for doc_id, _, lang in docs}
        is_correct = [
            lang == labels[doc_id]
            for doc_id, held_out, lang, _ in collect_sorted(result)
            if held_out
        ]
        assert sum(is_correct) >= 0.97 * len(is_correct)


@pytest.mark.parametrize("query", [queries.source_mix])
def test_source_mix_matches_reference_targets(result, folder):
    docs = table_rows(folder, "documents", "doc_id", "text", "source")
    docs = [
        (doc_id, len(brute_force.whitespace_tokens(text)), source)
        for doc_id, text, source in docs
    ]
    sizes = Counter()
    for _, size, source in docs:
        sizes[source] += size
    targets = brute_force.source_targets(sizes)
    expected = [
        (doc_id, size, sizes[source], float(targets[source]))
        for doc_id, size, source in docs
    ]
    assert_rows_equal(
        collect_sorted(result, "doc_id", "size", "source_size", "target"), expected
    )
    for _, size, source_size, target, sampled_size, copies in collect_sorted(result):
        assert sampled_size == size * copies <= 2 * size
        assert abs(copies - target / max(source_size, 1)) < 1


@pytest.mark.parametrize(
    "query, patterns",
    [
        (queries.document_secrets, brute_force.SECRET_PATTERNS),
        (queries.document_personal_data, brute_force.PERSONAL_PATTERNS),
    ],
)
def test_spans_match_reference_patterns(result, folder, patterns):
    docs = table_rows(folder, "documents", "doc_id", "text")
    expected = [
        (doc_id, *brute_force.span_summary(text, patterns)) for doc_id, text in docs
    ]
    assert_rows_equal([row[:-1] for row in collect_sorted(result)], expected)
    for digest, spans in collect_sorted(result, "base_sha256", "spans"):
        assert digest == brute_force.sha256(
            ",".join(s for s in spans.split(",") if s.split(":")[0] in patterns)
        )


@pytest.mark.parametrize("query", [queries.token_shards])
def test_shards_store_token_ids_in_document_order(result, folder, tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "word_bpe_49k.json"))
    docs = table_rows(folder, "documents", "doc_id", "text")
    expected = [
        (doc_id, *brute_force.token_summary(tokenizer, text)) for doc_id, text in docs
    ]
    assert_rows_equal(
        collect_sorted(result, "doc_id", "n_tokens", "ids_crc32"), expected
    )
    stored = result.sort_by("start").to_pydict()
    assert stored["doc_id"] == result.sort_by("doc_id")["doc_id"].to_pylist()
    assert stored["start"] == [0, *accumulate(stored["n_tokens"])][:-1]


@pytest.mark.parametrize("query", [queries.archived_pages])
def test_duplicate_payloads_become_revisit_records_of_lowest_page_id(result, folder):
    pages = [
        (page_id, html or "")
        for page_id, html in table_rows(folder, "pages", "page_id", "html")
    ]
    page_ids_by_html, expected = defaultdict(list), []
    for page_id, html in pages:
        page_ids_by_html[html].append(page_id)
    for page_id, html in pages:
        first_id = min(page_ids_by_html[html], key=lambda x: (x is None, x))
        record_fields = (
            ("revisit", first_id)
            if len(html.encode()) >= 100 and page_id != first_id
            else ("response", None)
        )
        expected.append(
            (page_id, len(html.encode()), brute_force.sha256(html), *record_fields)
        )
    assert_rows_equal(
        collect_sorted(
            result,
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
        ),
        expected,
    )
    assert sorted(result["position"].to_pylist()) == list(range(len(pages)))
