import random
from itertools import product

import pytest

from barsmith.llm.dedup.line_windows import remove_repeated_windows
from barsmith.llm.queries import deduplicated_lines, read_corpus_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_corpus,
    generate_text,
)

COLUMNS = ("text", "n_lines", "n_removed_lines")


def brute_force_line_dedup(texts: dict[int, str], window_size: int = 3) -> dict:
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, removed = text.split("\n"), set()
        non_blank_lines = [
            (i, line.strip(" \t\v\f\r"))
            for i, line in enumerate(lines)
            if line.strip(" \t\v\f\r")
        ]
        for start, length in product(
            range(len(non_blank_lines)), range(1, window_size + 1)
        ):
            line_numbers, window = zip(
                *non_blank_lines[start : start + length], strict=True
            )
            if len(window) < length or (
                length < window_size and len(" ".join(window).encode().split()) <= 50
            ):
                continue
            if window in seen:
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(window)
        results[doc_id] = (
            "\n".join(line for i, line in enumerate(lines) if i not in removed),
            len(lines),
            len(removed),
        )
    return results


def test_removes_later_occurrences_as_merged_line_ranges(spark):
    texts = [
        "a\nb\nc\nd",
        "x\na\n\n b\r\nc\nd\ny\nb\nc\nd",
        "a\nb\nz\nc\nd",
        "k\nk\nk\nk\nk",
        "a\nb\nc",
    ]
    result = remove_repeated_windows(create_corpus(spark, texts))
    assert collect_by_doc_id(result, "text", "removed") == {
        0: (texts[0], []),
        1: ("x\ny", [(1, 5), (7, 9)]),
        2: (texts[2], []),
        3: ("k", [(1, 4)]),
        4: ("", [(0, 2)]),
    }


def test_removes_long_duplicate_passages_of_one_or_two_lines(spark):
    long_line = generate_text(1, 51)
    line_pair = f"{generate_text(2, 25)}\n\n{generate_text(3, 26)}"
    short_line = generate_text(4, 50)
    earlier = [f"a\n{long_line}\nb", line_pair, short_line]
    later = [
        long_line,
        f"x\n{line_pair}\ny",
        short_line,
        f"p\na\n{long_line}\nb\nq",
        f"{generate_text(2, 25)}\nz",
    ]
    assert collect_by_doc_id(
        remove_repeated_windows(create_corpus(spark, earlier + later)),
        "text",
        "removed",
    ) == {
        **{doc_id: (text, []) for doc_id, text in enumerate(earlier)},
        3: ("", [(0, 0)]),
        4: ("x\ny", [(1, 3)]),
        5: (short_line, []),
        6: ("p\nq", [(1, 3)]),
        7: (later[4], []),
    }


@pytest.mark.parametrize("size", [1, 3])
def test_random_lines_with_hot_key_match_brute_force(cramped, size):
    rng = random.Random(size)
    lines = ["", " ", "a", " a", "é", *map(str, range(8))]
    texts = [
        "\n".join(rng.choices(lines, k=rng.randrange(25)))
        + "\nfooter\nof\nall" * (i % 2)
        for i in range(400)
    ]
    actual = collect_by_doc_id(
        remove_repeated_windows(create_corpus(cramped, texts), size), *COLUMNS
    )
    assert actual == brute_force_line_dedup(dict(enumerate(texts)), size)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert collect_by_doc_id(
        remove_repeated_windows(odd_docs), *COLUMNS
    ) == brute_force_line_dedup(EDGE_CASE_TEXTS)
    assert collect_by_doc_id(remove_repeated_windows(no_docs), *COLUMNS) == {}


def test_query_matches_brute_force(spark, medium_dir):
    texts = collect_by_doc_id(read_corpus_table(spark, medium_dir), "text")
    assert collect_by_doc_id(
        deduplicated_lines(spark, medium_dir), *COLUMNS
    ) == brute_force_line_dedup(texts)
