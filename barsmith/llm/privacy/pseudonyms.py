"""Replace PII and secrets throughout a corpus with keyed surrogates.

Each entity maps to one surrogate regardless of location or formatting, which preserves referential integrity. A
corpus-wide check ensures that no surrogate collides with another surrogate or a real value. Email addresses that shared
a domain still do, and an address derived from a person's name uses that person's surrogate name.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.batches import Slices, map_slices, map_partitions
from barsmith.llm.corpus import select_texts
from barsmith.llm.privacy.entities import (
    FORMATS,
    NAME_HINT,
    find_formatted_mentions,
    find_name_mentions,
    remove_overlaps,
)
from barsmith.llm.privacy.surrogates import generate_surrogate, match_surface_format
from barsmith.operators.skew import salted_join
from barsmith.session import get_shuffle_parallelism
from barsmith.staging import Stage, broadcast_if_small, workspace

_NAMED_MAILBOX = "^([a-z]+)([._])([a-z]+)[0-9]*@"


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Return each pseudonymized ``text``, its ``n_entities`` and its ``entities`` (``start``, ``end`` and ``kind``).

    Kinds are ``name``, ``email``, ``phone``, ``card``, ``iban``, ``national_id``, ``ip`` and ``secret``; offsets are
    code points in the output text. Texts without entities, including empty ones, are unchanged, and nulls become empty
    strings. Output is deterministic for a given corpus and key. Null or duplicate ids, extra columns and empty tables
    follow the corpus rules. Intermediate tables containing real values are deleted before returning.
    """
    if not key:
        raise ValueError("surrogates need a key")
    texts = select_texts(docs)
    with workspace(docs.sparkSession, "pseudonyms") as stage:
        mentions = stage(find_mentions(texts))
        surrogates = assign_surrogates(
            mentions.select("kind", "identity").distinct(), key, stage
        )
        resolved = salted_join(mentions, surrogates, ["kind", "identity"])
        edit = F.struct("start", "end", "kind", "surrogate")
        edits = resolved.groupBy("doc_id").agg(
            F.sort_array(F.collect_list(edit)).alias("edits")
        )
        texts_with_edits = texts.join(
            broadcast_if_small(edits, "surrogate-edits"), "doc_id", "left"
        )
    schema = "doc_id long, text string, n_entities long, entities array<struct<start: long, end: long, kind: string>>"
    return map_slices(texts_with_edits, _apply_edits, schema)


def find_mentions(texts: DataFrame) -> DataFrame:
    """Return one row per mention: ``doc_id``, ``start``, ``end``, ``kind`` and ``identity``."""

    def filter_texts(
        batch_texts: pa.Array, prefilter: str
    ) -> Iterator[tuple[int, str]]:
        indices = np.flatnonzero(pc.match_substring_regex(batch_texts, prefilter))
        return zip(indices.tolist(), batch_texts.take(indices).to_pylist(), strict=True)

    def scan_partition(batches: Slices) -> Iterator[list]:
        for batch in batches:
            mentions_by_row = defaultdict(list)
            for kind, prefilter, pattern in FORMATS:
                for i, text in filter_texts(batch["text"], prefilter):
                    mentions_by_row[i] += find_formatted_mentions(text, kind, pattern)
            for i, text in filter_texts(batch["text"], NAME_HINT):
                mentions_by_row[i] += find_name_mentions(text)
            ids, lengths = (
                batch["doc_id"].to_pylist(),
                pc.binary_length(batch["text"]).to_pylist(),
            )
            mentions = [
                (ids[i], *mention)
                for i, matches in mentions_by_row.items()
                for mention in remove_overlaps(matches, lengths[i])
            ]
            if mentions:
                yield list(map(list, zip(*mentions, strict=True)))

    return map_partitions(
        texts,
        scan_partition,
        "doc_id long, start long, end long, kind string, identity string",
    )


def assign_surrogates(entities: DataFrame, key: bytes, stage: Stage) -> DataFrame:
    """Assign each distinct ``kind`` and ``identity`` a unique ``surrogate`` that does not collide with a real value.

    Email addresses that may be derived from a name are processed last, because they depend on that name's surrogate.
    """
    entities = stage(entities).withColumn("owner", F.lit(None).cast("string"))
    real_values = entities.select("kind", F.col("identity").alias("surrogate"))
    is_named_email = (F.col("kind") == "email") & F.col("identity").rlike(
        _NAMED_MAILBOX
    )
    assigned = _assign_unique_surrogates(
        entities.where(~is_named_email), real_values, key, stage
    )
    emails = entities.where(is_named_email)
    if emails.isEmpty():
        return assigned
    emails = stage(_with_owners(emails, assigned.where(F.col("kind") == "name")))
    return assigned.union(
        _assign_unique_surrogates(
            emails, real_values.union(assigned.select("kind", "surrogate")), key, stage
        )
    )


def _with_owners(emails: DataFrame, names: DataFrame) -> DataFrame:
    """For each email whose local part consists of two known ``names``, set ``owner`` to their joined surrogates."""
    given, separator, last = (
        F.regexp_extract("identity", _NAMED_MAILBOX, group) for group in (1, 2, 3)
    )
    for part, part_expr in (("given", given), ("last", last)):
        name_lookup = names.select(
            F.col("identity").alias(part), F.col("surrogate").alias(f"new_{part}")
        )
        emails = salted_join(
            emails.withColumn(part, part_expr), name_lookup, [part], "left"
        )
    return emails.select(
        "kind", "identity", F.concat("new_given", separator, "new_last").alias("owner")
    )


def _assign_unique_surrogates(
    pending: DataFrame, reserved: DataFrame, key: bytes, stage: Stage
) -> DataFrame:
    """Assign each ``pending`` entity a unique surrogate that is not in ``reserved``.

    Each round generates several candidates per entity. Collisions are resolved by lowest attempt number, then lowest
    identity. Entities left unassigned are retried with more candidates.
    """
    assignments = []
    for attempts in (
        range(*bounds) for bounds in pairwise(4 * step**2 for step in count())
    ):
        grouped_candidates = _generate_candidates(pending, key, attempts).groupBy(
            "kind", "surrogate"
        )
        deduplicated = grouped_candidates.agg(
            F.min(F.struct("attempt", "identity")).alias("claim")
        )
        available = deduplicated.join(
            reserved, ["kind", "surrogate"], "left_anti"
        ).groupBy("kind", "claim.identity")
        assignments.append(
            stage(
                available.agg(F.min_by("surrogate", "claim.attempt").alias("surrogate"))
            )
        )
        pending = stage(
            pending.join(assignments[-1], ["kind", "identity"], "left_anti")
        )
        if pending.isEmpty():
            return reduce(DataFrame.union, assignments)
        reserved = reserved.union(assignments[-1].select("kind", "surrogate"))


def _generate_candidates(entities: DataFrame, key: bytes, attempts: range) -> DataFrame:
    def generate_for_partition(batches: Slices) -> Iterator[list]:
        for batch in batches:
            records = list(
                zip(
                    *(batch[name].to_pylist() for name in ("kind", "text", "owner")),
                    strict=True,
                )
            )
            for attempt in attempts:
                candidates = [
                    generate_surrogate(key, kind, identity, attempt, owner)
                    for kind, identity, owner in records
                ]
                yield [
                    batch["kind"],
                    batch["text"],
                    np.full(len(batch), attempt),
                    candidates,
                ]

    # Repartition explicitly: entities are small but CPU-intensive, so file size is a poor guide to parallelism.
    partitioned = entities.withColumnRenamed("identity", "text").repartition(
        get_shuffle_parallelism(entities.sparkSession), "text"
    )
    return map_partitions(
        partitioned,
        generate_for_partition,
        "kind string, identity string, attempt long, surrogate string",
    )


def _apply_edits(rows: pa.RecordBatch) -> list:
    texts = rows["text"].to_pylist()
    entities = [[] for _ in range(len(rows))]
    for i, edits in enumerate(rows["edits"].to_pylist()):
        text, parts, cursor, shift = texts[i], [], 0, 0
        for start, end, kind, surrogate in (edit.values() for edit in edits or ()):
            replacement = match_surface_format(text[start:end], kind, surrogate)
            parts += [text[cursor:start], replacement]
            entities[i].append((start + shift, start + shift + len(replacement), kind))
            cursor = end
            shift = shift + len(replacement) - (end - start)
        texts[i] = "".join([*parts, text[cursor:]])
    return [rows["doc_id"], texts, list(map(len, entities)), entities]
