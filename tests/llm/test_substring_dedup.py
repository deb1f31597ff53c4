"""Tests for content-defined chunking and substring deduplication."""

import re
from collections import defaultdict

import numpy as np

from lotwatch.llm.queries import deduplicated_passages, read_table
from lotwatch.llm.substring_dedup import (
    GEAR,
    split_content_defined_chunks,
    gear_hashes,
    remove_repeated_passages,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_passes_columns_through,
    collect_by_id,
    make_documents,
    make_numbered_documents,
    make_random_text,
)


def compute_rolling_hashes(data: bytes) -> list[int]:
    hashes, value, gear = [], 0, GEAR.tolist()
    for byte in data:
        hashes.append(value := ((value << 1) + gear[byte]) % 2**16)
    return hashes


def reference_chunks(data: bytes, radius: int = 24) -> list[bytes]:
    hashes, boundaries = compute_rolling_hashes(data), [0]
    for pos in range(16 + radius, len(data) - radius):
        is_local_max = hashes[pos - 1] <= hashes[pos] >= hashes[pos + 1]
        if is_local_max and hashes[pos] == max(hashes[pos - radius : pos + radius + 1]):
            word_starts = [i + 1 for i in range(pos, pos + radius) if data[i] <= 32]
            boundaries.append(
                (word_starts or [i for i in range(pos, pos + 4) if data[i] >> 6 != 2])[
                    0
                ]
            )
    boundaries = sorted(set(boundaries))
    return [
        data[a:b]
        for a, b in zip(boundaries, [*boundaries[1:], len(data)], strict=True)
        if b > a
    ]


def reference_dedup(texts: list[str | None]) -> list[str | None]:
    seen, results = set(), []
    for text in texts:
        retained, duplicate_run = b"", b""
        for chunk in reference_chunks((text or "").encode()):
            if chunk in seen:
                duplicate_run += chunk
            else:
                retained = (
                    retained
                    + (duplicate_run if len(duplicate_run) < 80 else b"")
                    + chunk
                )
                duplicate_run = b""
            seen.add(chunk)
        results.append(
            text
            and (
                retained + (duplicate_run if len(duplicate_run) < 80 else b"")
            ).decode()
        )
    return results


def find_repeated_passages(
    texts: list[str], n_words: int = 51
) -> list[tuple[int, int, int]]:
    """Return the text index and byte range of passages whose word n-grams occur in earlier texts."""
    first_seen, passages = {}, []
    for index, text in enumerate(texts):
        data = text.encode()
        word_spans = [word.span() for word in re.finditer(rb"\S+", data)]
        for (start, _), (_, end) in zip(
            word_spans, word_spans[n_words - 1 :], strict=False
        ):
            if first_seen.setdefault(data[start:end], index) < index:
                overlaps = (
                    passages and passages[-1][0] == index and start < passages[-1][2]
                )
                passages.append((index, passages.pop()[1] if overlaps else start, end))
    return passages


def test_gear_hashes_match_rolling_hash_reference():
    data = make_random_text(1, 100).encode()
    assert gear_hashes(
        np.frombuffer(data, np.uint8)
    ).tolist() == compute_rolling_hashes(data)


def test_matches_reference_for_edge_case_and_long_texts(cluster_like):
    passage = make_random_text(1, 80)
    long_text = make_random_text(3, 100_000)
    unspaced_text = make_random_text(2, 300, "漢字かな交じり文😀é").replace(" ", "")
    texts = [
        *EDGE_CASE_TEXTS,
        f"{make_random_text(4, 50)} {passage} {make_random_text(5, 50)} {passage}",
        f"{passage}\n{make_random_text(6, 40)}",
        unspaced_text,
        f"前{unspaced_text}後",
        "a" * 500,
        "a" * 500,
        f"{long_text} {passage}",
        long_text[-2000:],
    ]
    actual = collect_by_id(
        remove_repeated_passages(make_numbered_documents(cluster_like, texts))
    )
    assert [actual[index].text for index in range(len(texts))] == reference_dedup(texts)
    for index, text in enumerate(texts):
        n_removed_bytes = len((text or "").encode()) - len(
            (actual[index].text or "").encode()
        )
        assert (
            actual[index].n_removed_bytes
            == n_removed_bytes
            == sum(b - a for a, b in actual[index].removed)
        )


def test_insertion_changes_only_adjacent_chunks(spark):
    text = make_random_text(1, 2000)
    digests = defaultdict(set)
    for chunk in split_content_defined_chunks(
        make_numbered_documents(spark, [text, f"{text[:999]}new{text[999:]}"])
    ).collect():
        digests[chunk.doc.doc_id].add(chunk.digest_high)
    assert len(digests[0]) > 200 and 1 <= len(digests[1] - digests[0]) <= 4


def test_removes_repeated_51_word_passages_and_keeps_short_phrases(spark):
    def pad_with_random_text(seed: int, passage: str) -> str:
        return f"{make_random_text(seed, 30 + seed % 7)} {passage} {make_random_text(-seed + 10**6, 30)}"

    texts = [
        pad_with_random_text(1000 + index, make_random_text(index % 300, 51))
        for index in range(600)
    ]
    texts += [
        pad_with_random_text(2000 + index, make_random_text(999, 9))
        for index in range(100)
    ]
    actual = collect_by_id(
        remove_repeated_passages(make_numbered_documents(spark, texts))
    )
    assert {index for index, row in actual.items() if row.removed} == set(
        range(300, 600)
    )


def test_detects_same_periodic_passages_as_brute_force(spark):
    # These spam patterns are synthetic test data.
    patterns = [
        "spam ",
        "buy it now ",
        "one short line\n",
        "漢字 😀 ",
        "twenty-four bytes long. ",
    ]
    passages = [
        make_random_text(1, 51),
        *(pattern * -(-51 // len(pattern.split())) for pattern in patterns),
    ]
    texts = [
        f"{make_random_text(100 + index, 30)} {passage} {make_random_text(200 + index, 30)}"
        for index, passage in enumerate(passages * 3)
    ]
    actual = collect_by_id(
        remove_repeated_passages(make_numbered_documents(spark, texts))
    )
    repeats = find_repeated_passages(texts)
    assert len(repeats) == 2 * len(passages)
    for index, start, end in repeats:
        assert (
            sum(max(min(b, end) - max(a, start), 0) for a, b in actual[index].removed)
            >= 80
        )
    for index, row in actual.items():
        assert row.text.startswith(make_random_text(100 + index, 30))
        assert row.text.endswith(make_random_text(200 + index, 30))
    assert all(
        pattern in actual[index].text for index, pattern in enumerate(patterns, 1)
    )


def test_removes_repeated_byte_run_without_per_byte_chunks(spark):
    docs = make_numbered_documents(
        spark,
        [
            f"{make_random_text(n, 30)} {'=' * 100_000} {make_random_text(n + 2, 30)}"
            for n in (0, 1)
        ],
    )
    assert split_content_defined_chunks(docs).count() < 40
    assert all(
        row.n_removed_bytes > 99_800 for row in remove_repeated_passages(docs).collect()
    )


def test_multi_megabyte_text_matches_single_pass_reference(spark):
    long_text = make_random_text(1, 200_000)
    texts = [
        f"{long_text} {'la ' * 400_000}{make_random_text(2, 50)}",
        long_text[1_000_000:1_100_000],
    ]
    actual = collect_by_id(
        remove_repeated_passages(make_numbered_documents(spark, texts))
    )
    assert [actual[0].text, actual[1].text] == reference_dedup(texts)


def test_deduplicates_identical_chunks_in_adjacent_documents(spark):
    docs = make_documents(spark, [(2, "the same"), (1, "the same")]).coalesce(1)
    actual = collect_by_id(remove_repeated_passages(docs, min_repeat=1))
    assert (actual[1].text, actual[2].text) == ("the same", "")


def test_null_ids_sort_first_and_duplicate_rows_count_as_one_document(spark):
    a, b, c = (make_random_text(seed, 60) for seed in range(3))
    docs = make_documents(spark, [(None, a), (1, a), (2, b), (2, b), (2, c), (3, c)])
    actual = [
        (row.doc_id, row.text) for row in remove_repeated_passages(docs).collect()
    ]
    expected = [(None, a), (1, ""), (2, b), (2, b), (2, c), (3, "")]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_empty_input_and_column_passthrough(spark):
    assert remove_repeated_passages(make_numbered_documents(spark, [])).count() == 0
    docs = make_numbered_documents(spark, [make_random_text(1, 60)] * 2)
    assert_passes_columns_through(remove_repeated_passages, docs, ("removed",))


def test_query_matches_reference(spark, sample):
    docs = read_table(spark, sample, "documents").orderBy("doc_id").collect()
    actual = collect_by_id(deduplicated_passages(spark, sample))
    assert [actual[doc.doc_id].text for doc in docs] == reference_dedup(
        [doc.text for doc in docs]
    )
