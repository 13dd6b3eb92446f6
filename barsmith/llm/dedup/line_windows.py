"""Passage deduplication over sliding windows of lines, using only Spark SQL functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.columns import evaluate_once
from barsmith.llm.corpus import select_texts
from barsmith.operators.skew import salted_join
from barsmith.staging import broadcast_if_small, workspace

_PADDING = " \t\v\f\r"
_DIGEST_BYTES = 16


def remove_repeated_windows(
    docs: DataFrame, window_lines: int = 3, passage_words: int = 50
) -> DataFrame:
    """Remove lines that duplicate an earlier window of ``window_lines`` lines from each document's ``text``.

    Lines are split on line feeds and trimmed before comparison. Blank lines do not count towards the window size and
    are removed only when inside a duplicate window. The first occurrence by ``doc_id`` and line number is kept, so
    duplicates within a document are also removed. A shorter sequence of lines also counts as a window if it has more
    than ``passage_words`` whitespace-separated words. Texts with no window, such as null or empty ones, are kept whole.

    Also returns ``n_lines``, ``n_removed_lines`` and ``removed``, the maximal runs of removed lines as zero-based
    ``first`` and ``last`` line numbers. Null or duplicate IDs, other columns and empty tables follow the corpus rules.
    """
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    lines = select_texts(docs).select(
        "doc_id", evaluate_once(F.split("text", "\n")).alias("lines")
    )
    with workspace(docs.sparkSession, "line-windows") as stage:
        duplicates = _find_duplicate_windows(
            stage(_build_line_windows(lines, window_lines, passage_words))
        )
        runs = broadcast_if_small(
            _merge_overlapping_windows(duplicates), "removed-lines"
        )
    with_runs = lines.join(runs, "doc_id", "left").withColumn(
        "removed", F.coalesce("removed", F.array())
    )
    n_removed_lines = F.aggregate(
        "removed", F.lit(0), lambda acc, run: acc + run["last"] - run["first"] + 1
    )
    return with_runs.select(
        "doc_id",
        F.array_join(
            _get_lines_outside_runs(F.col("lines"), F.col("removed")), "\n"
        ).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        n_removed_lines.cast("long").alias("n_removed_lines"),
        "removed",
    )


def _build_line_windows(
    lines: DataFrame, window_lines: int, passage_words: int
) -> DataFrame:
    """Return one row per window with its ``digest``, ``doc_id``, and ``first`` and ``last`` line numbers."""

    def annotate_line(line: Column, line_no: Column) -> Column:
        return F.struct(
            line.alias("line"),
            line_no.alias("no"),
            F.regexp_count(line, F.lit(r"\S+")).alias("words"),
        )

    def build_window(length: int) -> Column:
        """Build the window at ``start``, or null if it passes the last line or has too few lines and too few words."""
        members = [F.get("filled", F.col("start") + offset) for offset in range(length)]
        text = F.concat_ws("\n", *(line["line"] for line in members))
        n_words = sum(line["words"] for line in members)
        digest = F.unhex(F.sha2(text, 256)).substr(1, _DIGEST_BYTES)
        window = F.struct(
            digest.alias("digest"),
            members[0]["no"].alias("first"),
            members[-1]["no"].alias("last"),
        )
        return F.when(
            (
                members[-1].isNotNull()
                if length == window_lines
                else n_words > passage_words
            ),
            window,
        )

    numbered = F.transform(
        F.transform("lines", lambda line: F.btrim(line, F.lit(_PADDING))), annotate_line
    )
    non_blank = lines.select(
        "doc_id",
        evaluate_once(F.filter(numbered, lambda line: line["line"] != "")).alias(
            "filled"
        ),
    )
    starts = F.explode(F.sequence(F.lit(0), F.size("filled") - 1))
    return (
        non_blank.where(F.size("filled") > 0)
        .withColumn("start", starts)
        .select(
            "doc_id", F.inline(F.array(*map(build_window, range(1, window_lines + 1))))
        )
        .where(F.col("digest").isNotNull())
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    position = F.struct("doc_id", "first")
    digest_stats = windows.groupBy("digest").agg(
        F.min(position).alias("earliest"), F.count("*").alias("times")
    )
    duplicate_digests = digest_stats.where(F.col("times") > 1).drop("times")
    return salted_join(windows, duplicate_digests, ["digest"]).where(
        position != F.col("earliest")
    )


def _merge_overlapping_windows(windows: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent windows within each document.

    First and last line numbers are sorted independently and zipped back together. The resulting spans cover the same
    lines and have non-decreasing end positions.
    """
    spans = F.col("spans")

    def has_gap(prev_span: Column, next_span: Column) -> Column:
        return F.coalesce(prev_span["last"] + 1 < next_span["first"], F.lit(True))

    run_starts = F.filter(spans, lambda span, i: has_gap(F.get(spans, i - 1), span))
    run_ends = F.filter(spans, lambda span, i: has_gap(span, F.get(spans, i + 1)))
    runs = F.zip_with(
        run_starts,
        run_ends,
        lambda a, b: F.struct(a["first"].alias("first"), b["last"].alias("last")),
    )
    bounds = windows.groupBy("doc_id").agg(
        *(F.sort_array(F.collect_list(name)).alias(name) for name in ("first", "last"))
    )
    doc_spans = bounds.select(
        "doc_id", evaluate_once(F.arrays_zip("first", "last")).alias("spans")
    )
    return doc_spans.select("doc_id", runs.alias("removed"))


def _get_lines_outside_runs(lines: Column, runs: Column) -> Column:
    """Return the lines not covered by any run."""
    prev_ends = F.concat(F.array(F.lit(-1)), runs["last"])
    next_starts = F.concat(runs["first"], F.array(F.size(lines)))
    return F.flatten(
        F.zip_with(
            prev_ends,
            next_starts,
            lambda last, first: F.slice(lines, last + 2, first - last - 1),
        )
    )
