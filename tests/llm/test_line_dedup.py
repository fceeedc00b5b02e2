"""Test the suffix array and line deduplication against brute-force references."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import pairwise, takewhile
from os.path import commonprefix

from leaktrace.llm.documents import read_table
from leaktrace.llm.jobs import deduplicated_lines
from leaktrace.llm.line_dedup import (
    MIN_CHARS,
    dedup_lines,
    drop_repeated_lines,
    find_repeated_line_runs,
)
from leaktrace.llm.suffix_array import find_longest_previous_matches, build_suffix_array
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import make_edge_case_rows, prose

A, B, C = (prose(seed, 12) for seed in range(3))


def test_suffix_array_and_longest_previous_matches_across_blocks(frame):
    rng = random.Random(1)
    sequences = ["".join(rng.choices("aaabc", k=rng.randint(1, 12))) for _ in range(40)]
    sequences += ["a" * 11, "ab" * 6] * 2
    rows, suffixes = [], []
    for sequence in sequences:
        start = len(rows)
        rows += [
            (start + i, symbol, start, start + len(sequence))
            for i, symbol in enumerate(sequence)
        ]
        suffixes += [sequence[i:] for i in range(len(sequence))]
    suffix_array_df = build_suffix_array(
        frame(rows, "position long, symbol string, start long, end long"),
        head=2,
        block_bits=4,
    )

    actual = collect_rows(suffix_array_df.orderBy("slot"), "position", "lcp")
    assert [suffixes[position] for position, _ in actual] == sorted(suffixes)
    assert [lcp for _, lcp in actual] == [
        0,
        *(len(commonprefix(pair)) for pair in pairwise(sorted(suffixes))),
    ]

    matches = collect_rows(find_longest_previous_matches(suffix_array_df, block_bits=4))
    expected_lengths = {
        p: max(len(commonprefix([suffixes[p], other])) for other in ["", *suffixes[:p]])
        for p in range(len(rows))
    }
    assert sorted(row[:2] for row in matches) == [
        (p, length) for p, length in expected_lengths.items() if length
    ]
    assert all(
        source < p and suffixes[source][:length] == suffixes[p][:length]
        for p, length, source in matches
    )


def test_line_dedup_matches_brute_force_on_sample_documents(spark, sample):
    previous_suffixes = defaultdict(list)
    expected = []
    rows = sorted(
        collect_rows(read_table(spark, sample, "documents"), "doc_id", "text")
    )
    line_counts = Counter(line.strip() for _, text in rows for line in text.split("\n"))
    for doc_id, text in rows:
        lines, removed_indices = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for position, start_line in enumerate(nonblank_indices):
            suffix = [lines[i].strip() for i in nonblank_indices[position:]]
            run = max(
                (
                    commonprefix([suffix, other])
                    for other in previous_suffixes[suffix[0]]
                ),
                key=len,
                default=[],
            )
            if sum(map(len, run)) < MIN_CHARS:
                run = list(
                    takewhile(
                        lambda line: (line_counts[line] - 1) * len(line) >= MIN_CHARS,
                        run,
                    )
                )
            if run:
                removed_indices.update(
                    range(start_line, nonblank_indices[position + len(run) - 1] + 1)
                )
            previous_suffixes[suffix[0]].append(suffix)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        expected.append((doc_id, deduped_text, len(lines), len(removed_indices)))
    assert_rows_equal(deduplicated_lines(spark, sample), expected)


def test_keeps_first_occurrence_and_drops_short_lines_only_within_long_runs(documents):
    cases = {
        1: (f"{A}\nelse:\n{B}\nend", None),
        2: (f"own\n  {A}\r\n\nelse:\nmine\n\nend\n", "own\nmine\n\nend\n"),
        3: (f"{A}\nelse:\n{B}\nend", ""),
        4: ("\n".join([C] * 20), C),
        5: ("else:\nend", None),
        None: (f"{B}\nunnamed", "unnamed"),
    }
    rows = [(doc_id, text) for doc_id, (text, _) in cases.items()]
    expected = [
        (doc_id, text if deduped_text is None else deduped_text)
        for doc_id, (text, deduped_text) in cases.items()
    ]
    docs_df = documents([*rows[::-1], rows[0], *make_edge_case_rows()])
    deduped_df = drop_repeated_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    unchanged_rows = [row[:2] for row in (rows[0], *make_edge_case_rows())]
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [row for row in expected if row[1]] + unchanged_rows,
    )


def test_keeps_frequent_short_line_only_in_first_document(documents):
    # Synthetic 30-character licence notice.
    notice = "Shared under the Acme licence."
    rows = [(n, f"opening {n}\n{notice}\nclosing {n}") for n in range(300)]
    expected = [
        (*rows[0], 3, 0),
        *((n, f"opening {n}\nclosing {n}", 3, 1) for n in range(1, 300)),
    ]
    assert_rows_equal(dedup_lines(documents(rows[::-1])), expected)


def test_drops_only_frequent_lines_and_counts_duplicate_rows_once(documents):
    cases = {
        1: ("rare\nmenu\nhome\nodd", "rare\nmenu\nhome\nodd"),
        2: ("rare\nmenu\n\nhome\nodd", "rare\nodd"),
        3: ("own" + "\nhome\nmenu" * 12, "own"),
    }
    doc_ids = [1, 3, *[2] * 20]
    deduped_df = dedup_lines(documents([(n, cases[n][0]) for n in doc_ids]))
    assert_rows_equal(
        deduped_df.select("doc_id", "text"), [(n, cases[n][1]) for n in doc_ids]
    )


def test_repeated_runs_are_maximal_and_reference_earlier_occurrence(documents):
    docs_df = documents(
        [(1, "a\nb\nc"), (2, "c\nd\n\ne"), (3, "x\na\nb\nc\nd\ne\ny\nb")]
    )
    assert_rows_equal(
        find_repeated_line_runs(docs_df, min_lines=2, min_chars=0),
        [(3, 1, 3, 3, 3, 1, 0), (3, 3, 5, 3, 3, 2, 0)],
    )


def test_counts_lines_and_preserves_null_text(documents):
    deduped_df = dedup_lines(
        documents([(1, None), (2, ""), (3, A), (4, A), (5, f"{A}\nnew")])
    )
    assert_rows_equal(
        deduped_df,
        [(1, None, 0, 0), (2, "", 0, 0), (3, A, 1, 0), (4, "", 1, 1), (5, "new", 2, 1)],
    )


def test_empty_input(documents):
    assert dedup_lines(documents([])).count() == 0
