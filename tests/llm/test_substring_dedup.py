from __future__ import annotations

import random
from collections import Counter
from itertools import cycle, islice, product

import numpy as np
import pyarrow as pa

from tests.llm.corpus import (
    CLASHING_COLUMNS,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from threadlens.llm.substring_dedup import (
    split_content_defined_chunks,
    gear_hashes,
    remove_repeated_passages,
)


def test_gear_hashes_match_sequential_rolling_hash():
    data = np.frombuffer(generate_text(0, 40).encode(), np.uint8)
    gear_table = {
        byte: int(gear_hashes(np.array([byte], np.uint8))[0]) for byte in set(data)
    }
    rolling_hashes = [0]
    for byte in data:
        rolling_hashes.append(((rolling_hashes[-1] << 1) + gear_table[byte]) & 0xFFFF)
    assert gear_hashes(data).tolist() == rolling_hashes[1:]


def test_chunks_cover_all_words_and_are_stable_under_insertion():
    text = generate_text(1, 2000)
    edited_text = f"new start {text[:7000]}inserted{text[7000:]}"
    chunks = split_content_defined_chunks(pa.array([text]))
    batch_chunks = split_content_defined_chunks(
        pa.array(["a", edited_text, "", text, "b"])
    )
    assert (
        b" ".join(
            text.encode()[start:end] for start, end in zip(chunks.start, chunks.end)
        ).decode()
        == text
    )
    assert (
        batch_chunks.digest[batch_chunks.text == 3].tolist() == chunks.digest.tolist()
    )
    assert (
        len(set(chunks.digest) - set(batch_chunks.digest[batch_chunks.text == 1]))
        <= 4
        < len(set(chunks.words))
    )


def test_removes_exact_spans_of_duplicate_passages_meeting_min_length(spark):
    rng, rows, expected = random.Random(0), [], {}
    for passage_id in range(150):
        length = rng.choice([20, 49, 50, 51, 60, 300])
        passage = generate_text(passage_id, length)
        for copy_index in range(200 if passage_id == 0 else 3):
            doc_id = len(rows)
            prefix = f"{generate_text(1000 + doc_id, rng.randint(1, 80))} <{doc_id}>"
            suffix = f"<{doc_id}> {generate_text(5000 + doc_id, 9)}"
            rows.append((doc_id, f"{prefix} {passage} {suffix}"))
            span = (
                len(prefix) + 1,
                len(prefix) + len(passage) + 2,
                doc_id - copy_index,
            )
            expected[doc_id] = (
                (f"{prefix} {suffix}", [span])
                if copy_index and length >= 50
                else (rows[-1][1], [])
            )
    rng.shuffle(rows)
    actual = remove_repeated_passages(create_documents_df(spark, rows)).collect()
    assert {
        row.doc_id: (row.text, [tuple(span) for span in row.removed]) for row in actual
    } == expected


def test_passage_length_is_measured_in_words_regardless_of_word_length(spark):
    rows, expected = [], {}
    for passage_id, (length, padding, has_common_suffix) in enumerate(
        product([49, 50, 75, 100], [130, 700], [False, True])
    ):
        # The URLs are synthetic.
        filler = "x" * padding
        paths = [
            (word, filler) if has_common_suffix else (filler, word)
            for word in generate_text(passage_id, length).split()
        ]
        passage = " ".join(
            f"https://example.invalid/{passage_id}/{'/'.join(path)}" for path in paths
        )
        for copy_index in range(2):
            doc_id = len(rows)
            prefix = f"{generate_text(1000 + doc_id, 5 + doc_id)} <{doc_id}>"
            suffix = f"<{doc_id}> {generate_text(5000 + doc_id, 9)}"
            rows.append((doc_id, f"{prefix} {passage} {suffix}"))
            expected[doc_id] = (
                f"{prefix} {suffix}" if copy_index and length >= 50 else rows[-1][1]
            )
    actual = remove_repeated_passages(create_documents_df(spark, rows)).collect()
    assert sorted(
        row.doc_id for row in actual if row.text == expected[row.doc_id]
    ) == list(expected)


def test_removes_only_repeated_windows_from_near_duplicates(spark):
    rng, texts = random.Random(1), []
    for copy_index in range(40):
        words = generate_text(7, 400).split()
        for _ in range(rng.randint(0, 12)):
            words[rng.randrange(400)] = f"edit{copy_index}"
        texts.append(" ".join(words))

    def find_repeated_positions(window_size: int) -> set[tuple[int, int]]:
        seen, positions = set(), set()
        for doc_id, text in enumerate(texts):
            windows = [
                tuple(text.split()[i : i + window_size])
                for i in range(401 - window_size)
            ]
            positions |= {
                (doc_id, i + offset)
                for i, window in enumerate(windows)
                if window in seen
                for offset in range(window_size)
            }
            seen.update(windows)
        return positions

    removed_positions = {
        (row.doc_id, i)
        for row in remove_repeated_passages(
            create_documents_df(spark, enumerate(texts))
        ).collect()
        for span in row.removed
        for i in range(
            *(
                len(texts[row.doc_id][:boundary].split())
                for boundary in (span.start, span.end)
            )
        )
    }
    assert removed_positions <= find_repeated_positions(12)
    assert len(find_repeated_positions(50) - removed_positions) < 0.01 * len(
        removed_positions
    )


def test_handles_edge_case_rows_exact_duplicates_and_repeats_within_document(spark):
    passage = generate_text(10, 70)
    long_text = dict(make_edge_case_rows())[50]
    changed = {
        (61, passage): "",
        (
            62,
            f"{generate_text(11, 60)}\nthen {generate_text(11, 60)}",
        ): f"{generate_text(11, 60)}\nthen",
        (63, "start " + " ".join(long_text.split()[-80:])): "start",
    }
    unchanged = [*make_edge_case_rows(), (60, passage), (60, passage), (None, passage)]
    docs = with_clashing_columns(
        create_documents_df(spark, [*unchanged, *changed, (61, passage)])
    )
    result_df = remove_repeated_passages(docs.withColumn("removed", docs.text))
    assert result_df.columns == ["doc_id", "text", *CLASHING_COLUMNS, "removed"]
    expected = [
        *unchanged,
        *((doc_id, text) for (doc_id, _), text in changed.items()),
        (61, ""),
    ]
    assert Counter(
        (row.doc_id, row.text) for row in result_df.collect() if row.row == "my row"
    ) == Counter(expected)


def test_collapses_long_consecutive_repeats_to_first_occurrence(spark):
    rows, expected = [], {}
    for period in (1, 2, 3, 4, 9):
        for repeated_word_count in (49, 50, 51, 66, 3000):
            doc_id = len(rows)
            pattern = [
                f"{word}{doc_id}" for word in generate_text(doc_id, period).split()
            ]
            repeated_text = " ".join(
                islice(cycle(pattern), period + repeated_word_count)
            )
            prefix = generate_text(100 + doc_id, doc_id + 1)
            suffix = f"<{doc_id}>"
            rows.append((doc_id, f"{prefix} {repeated_text} {suffix}"))
            expected[doc_id] = (
                " ".join([prefix, *pattern, suffix])
                if repeated_word_count >= 50
                else rows[-1][1]
            )
    assert {
        row.doc_id: row.text
        for row in remove_repeated_passages(create_documents_df(spark, rows)).collect()
    } == expected


def test_empty_input_preserves_columns(spark):
    result_df = remove_repeated_passages(create_documents_df(spark, []), spans=None)
    assert result_df.columns == ["doc_id", "text"] and result_df.collect() == []


def test_rows_sharing_doc_id_are_deduplicated_only_against_earlier_documents(spark):
    earlier, shared, later = (generate_text(seed, 70) for seed in (1, 2, 3))
    rows = [
        (1, earlier),
        (2, f"{shared} {earlier}"),
        (2, f"{later} {shared}"),
        (3, f"own words {later}"),
    ]
    actual = remove_repeated_passages(
        create_documents_df(spark, rows), spans=None
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        [(1, earlier), (2, shared), rows[2], (3, "own words")]
    )
