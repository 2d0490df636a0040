"""Exact substring deduplication across documents using Aho-Corasick automata.

1. **Find candidates.** Each window has an *anchor* (minimizer), the minimum hash of the
   half-windows it contains. Equal windows have equal anchors and adjacent windows usually share
   one, which keeps the shuffle small. Only text spans (``stretches``) whose anchors occur in
   multiple documents can be duplicates.
2. **Verify.** Windows in the candidate spans are compared by their full hashes. Runs of duplicate
   windows become *passages*, whose text is extracted from the first document containing them.
3. **Match.** Documents are hash-partitioned into shards. Each shard compiles its duplicate passages
   into Aho-Corasick automata and scans all its documents with them.

Words are removed only on an exact automaton match with text from an earlier document. Sharding by
document rather than by passage keeps the work linear and avoids skew from common passages.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    lit,
    min_by,
    octet_length,
    pmod,
    row_number,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from lapsewatch.llm.kernels import run_starts, sliding_reduce, true_runs
from lapsewatch.llm.tasks import (
    arrow_schema,
    map_chunks,
    map_rows,
    iter_tuples,
    to_utf8_bytes,
)
from lapsewatch.llm.words import TokenizedTexts
from lapsewatch.operators.skew import salted_left_join, with_group_aggregates
from lapsewatch.sources.scratch import materialize

# An automaton uses about 80 bytes per character. Shards above this limit build multiple automata.
AUTOMATON_CHARS = 500_000
# Longer passages are split into overlapping phrases to keep matching fast on periodic text.
PHRASE_WINDOWS = 400
# Hash texts in chunks of this size so that the working arrays fit in the CPU cache.
CHUNK_BYTES = 256 << 10

RESULT_SCHEMA = "kept binary, n_words bigint, n_removed bigint, removed array<struct<start: int, end: int>>"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    shard_bytes: int = 2 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Ids must be integers. Windows are
    matched against the original input. Every row is returned with its deduplicated text, plus
    ``n_words`` (before removal), ``n_removed`` and the ``removed`` word ranges ``[start, end)``.
    Whitespace within the remaining text is preserved.

    Null, empty and short texts are unchanged, as are duplicates within a single document. Rows that
    share an id are not deduplicated against each other. Rows with a null id are left unchanged and
    do not affect other rows.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    doc_id = col(id_column).cast("bigint").alias("doc_id")
    text = to_utf8_bytes(text_column).alias("text")
    texts = docs.select(doc_id, text).dropna()

    find_anchors = partial(_anchor_rows, window=window)
    anchors = map_chunks(
        texts, find_anchors, "anchor bigint, doc_id bigint", CHUNK_BYTES
    )
    anchors = materialize(anchors, "anchors")
    n_shards = (
        1 + (docs.agg(F.sum(octet_length(text_column))).first()[0] or 0) // shard_bytes
    )

    candidates = materialize(_find_candidate_spans(texts, anchors, window), "stretches")
    passages = materialize(
        _find_duplicate_passages(candidates, window, n_shards), "passages"
    )

    base_docs = docs.drop("n_words", "n_removed", "removed")
    shard_key = coalesce(doc_id, xxhash64(text_column))
    sharded = base_docs.select(
        _shard_id(shard_key, n_shards),
        doc_id,
        col(text_column).cast("binary").alias("text"),
        struct("*").dropFields(f"`{text_column}`").alias("row"),
    )
    pa_schema = arrow_schema(RESULT_SCHEMA)

    def deduplicate_shard(shard_docs: pa.Table, shard_passages: pa.Table) -> pa.Table:
        results = _remove_passages(
            shard_docs.select(["doc_id", "text"]), shard_passages, window
        )
        return pa.Table.from_pylist(list(results), pa_schema).append_column(
            "row", shard_docs["row"]
        )

    schema = StructType.fromDDL(RESULT_SCHEMA).add(sharded.schema["row"])
    shards = sharded.groupBy("shard").cogroup(passages.groupBy("shard"))
    deduped = shards.applyInArrow(deduplicate_shard, schema)
    columns = {
        name: deduped.row[name].alias(name)
        for name in base_docs.columns
        if name != text_column
    }
    columns[text_column] = deduped.kept.cast("string").alias(text_column)
    return deduped.select(
        *map(columns.get, base_docs.columns), "n_words", "n_removed", "removed"
    )


def _shard_id(shard_key: Column | str, n_shards: int) -> Column:
    return pmod(xxhash64(shard_key), lit(n_shards)).alias("shard")


def _find_candidate_spans(
    texts: DataFrame, anchors: DataFrame, window: int
) -> DataFrame:
    """Collect each document's spans (``stretches``) whose anchors also occur in other documents."""
    aggregates = {"shared": F.min("doc_id") < F.max("doc_id")}
    shared = with_group_aggregates(anchors, ["anchor"], "doc_id", aggregates).where(
        "shared"
    )
    anchors_by_doc = shared.groupBy("doc_id").agg(
        collect_list("anchor").alias("anchors")
    )

    extract_spans = partial(_span_rows, window=window)
    schema = "doc_id bigint, stretch binary"
    spans = map_chunks(
        texts.join(anchors_by_doc, "doc_id"), extract_spans, schema, CHUNK_BYTES
    )
    return spans.groupBy("doc_id").agg(
        sort_array(collect_set("stretch")).alias("stretches")
    )


def _find_duplicate_passages(
    candidates: DataFrame, window: int, n_shards: int
) -> DataFrame:
    """Return each duplicate ``passage`` per ``shard``, with the ``first_doc`` containing it.

    Documents with identical spans are deduplicated by digest, so only the first of them needs
    window-level comparison.
    """
    digest = unhex(sha2(array_join(col("stretches").cast("array<string>"), "\n"), 256))
    digests = candidates.select("doc_id", digest.alias("digest"))
    with_first_doc = with_group_aggregates(
        digests, ["digest"], "doc_id", {"first_doc": F.min("doc_id")}
    )
    duplicates = materialize(
        with_first_doc.where("first_doc < doc_id").drop("digest"), "copies"
    )
    shard = _shard_id("doc_id", n_shards)
    duplicate_spans = candidates.join(duplicates, "doc_id").select(
        shard, "first_doc", explode("stretches")
    )

    runs = _find_duplicate_ranges(
        candidates.join(duplicates, "doc_id", "left_anti"), window
    )
    shard_ranges = runs.groupBy(shard, "first_doc").agg(
        collect_set("words").alias("ranges")
    )
    sources = candidates.withColumnRenamed("doc_id", "first_doc")
    shard_ranges = salted_left_join(
        materialize(shard_ranges, "runs"), sources, ["first_doc"], spread_by="shard"
    )

    def extract_passages(rows: Iterator[tuple]) -> Iterator[tuple]:
        for shard_id, first_doc, ranges, spans in rows:
            words = b"  ".join(spans).split(b" ")
            for start, end in ranges:
                yield shard_id, first_doc, b" ".join(words[start:end])

    shard_ranges = shard_ranges.select("shard", "first_doc", "ranges", "stretches")
    return map_rows(
        shard_ranges, extract_passages, "shard bigint, first_doc bigint, passage binary"
    ).union(duplicate_spans)


def _find_duplicate_ranges(candidates: DataFrame, window: int) -> DataFrame:
    """Find the word ranges in the spans of ``first_doc`` that recur in a later ``doc_id``."""
    schema = "hash bigint, doc_id bigint, position int, is_new boolean"
    windows = map_chunks(
        candidates, partial(_window_rows, window=window), schema, CHUNK_BYTES
    )
    aggregates = {
        "first_doc": F.min("doc_id"),
        "first_position": min_by("position", when(col("is_new"), col("doc_id"))),
        "n_docs": count_if("is_new"),
    }
    with_first_doc = with_group_aggregates(windows, ["hash"], "doc_id", aggregates)
    duplicates = with_first_doc.where("n_docs > 1 AND first_doc < doc_id").select(
        "doc_id",
        "first_doc",
        "first_position",
        expr("position - first_position AS shift"),
    )
    partition_keys = ["doc_id", "first_doc", "shift"]
    rank = row_number().over(
        Window.partitionBy(partition_keys).orderBy("first_position")
    )
    return (
        duplicates.withColumn("run", col("first_position") - rank)
        .groupBy(*partition_keys, "run")
        .agg(
            array(F.min("first_position"), F.max("first_position") + window).alias(
                "words"
            )
        )
    )


def _anchors(words: TokenizedTexts, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and the anchor hash of each window."""
    half = (window + 1) // 2
    starts = words.window_starts(window)
    return (
        starts,
        sliding_reduce(words.window_hashes(half), window - half + 1, np.minimum)[
            starts
        ],
    )


def _anchor_rows(chunk: pa.RecordBatch, window: int) -> Iterator[list]:
    """Yield the distinct anchors of each document."""
    words = TokenizedTexts(chunk["text"].to_pylist())
    starts, anchors = _anchors(words, window)
    row_idx = words.text_of[starts]
    keep_idx = run_starts(anchors, row_idx)
    keep_idx = keep_idx[np.argsort(anchors[keep_idx], kind="stable")]
    keep_idx = keep_idx[run_starts(anchors[keep_idx], row_idx[keep_idx])]
    yield [anchors[keep_idx], chunk["doc_id"].to_numpy()[row_idx[keep_idx]]]


def _span_rows(chunk: pa.RecordBatch, window: int) -> Iterator[list]:
    """Yield the text of each run of windows whose anchors are in the shared ``anchors``."""
    words = TokenizedTexts(chunk["text"].to_pylist())
    starts, anchors = _anchors(words, window)
    starts = starts[np.array(pc.is_in(anchors, chunk["anchors"].flatten()))]
    row_idx = words.text_of[starts]
    run_offsets = run_starts(starts - np.arange(len(starts)), row_idx)
    runs = pairwise([*run_offsets, len(starts)])
    spans = [
        words.quote(starts[first], starts[end - 1] + window) for first, end in runs
    ]
    yield [chunk["doc_id"].to_numpy()[row_idx[run_offsets]], spans]


def _window_rows(chunk: pa.RecordBatch, window: int) -> Iterator[list]:
    """Yield each window's hash and position, flagging its first occurrence in each document.

    Positions are word offsets across all of a document's spans, with a gap of one after each span
    so that runs cannot cross span boundaries.
    """
    words = TokenizedTexts(chunk["stretches"].flatten().to_pylist())
    starts = words.window_starts(window)
    hashes = words.window_hashes(window)[starts]
    span_idx = words.text_of[starts]
    n_spans = chunk["stretches"].value_lengths().to_numpy()
    row_idx = np.repeat(np.arange(len(chunk)), n_spans)[span_idx]
    span_offsets = np.cumsum(n_spans) - n_spans
    positions = starts + span_idx - (words.firsts[span_offsets] + span_offsets)[row_idx]

    hash_order = np.argsort(hashes, kind="stable")
    is_new = np.zeros(len(hashes), bool)
    is_new[hash_order[run_starts(hashes[hash_order], row_idx[hash_order])]] = True
    yield [hashes, chunk["doc_id"].to_numpy()[row_idx], positions, is_new]


def _to_automaton_text(words: list[bytes]) -> str:
    """Format words as automaton input: one character per byte, with spaces around each word."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _build_automata(passages: pa.Table, window: int) -> Iterator[ahocorasick.Automaton]:
    """Yield size-bounded automata that map each phrase to its first document id and its length."""
    first_docs: dict[str, int] = {}
    for first_doc, passage in iter_tuples(passages.select(["first_doc", "passage"])):
        words = passage.split()
        for start in range(0, len(words) - window + 1, PHRASE_WINDOWS):
            phrase = _to_automaton_text(
                words[start : start + PHRASE_WINDOWS + window - 1]
            )
            first_docs[phrase] = min(first_doc, first_docs.get(phrase, first_doc))

    while first_docs:
        automaton, n_chars = ahocorasick.Automaton(), 0
        while first_docs and n_chars < AUTOMATON_CHARS:
            phrase, first_doc = first_docs.popitem()
            automaton.add_word(phrase, (first_doc, len(phrase)))
            n_chars += len(phrase)
        automaton.make_automaton()
        yield automaton


def _remove_passages(docs: pa.Table, passages: pa.Table, window: int) -> Iterator[dict]:
    doc_ids, texts = (column.to_pylist() for column in docs.columns)
    search_texts = [_to_automaton_text((text or b"").split()) for text in texts]
    match_masks = [np.zeros(len(search_text) - 1, bool) for search_text in search_texts]
    for automaton in _build_automata(passages, window):
        for doc_id, search_text, mask in zip(doc_ids, search_texts, match_masks):
            for match_end, (first_doc, length) in automaton.iter(search_text):
                if doc_id is not None and first_doc < doc_id:
                    mask[match_end + 1 - length : match_end] = True

    for text, search_text, mask in zip(texts, search_texts, match_masks):
        leading_spaces = np.frombuffer(
            search_text[:-1].encode("latin-1"), np.uint8
        ) == ord(" ")
        is_removed = mask[leading_spaces]
        ranges = true_runs(is_removed) if is_removed.any() else []
        yield {
            "kept": _remove_word_ranges(text, ranges) if ranges else text,
            "n_words": len(is_removed),
            "n_removed": sum(end - start for start, end in ranges),
            "removed": list(map(tuple, ranges)),
        }


def _remove_word_ranges(text: bytes, ranges: list[list[int]]) -> bytes:
    """Remove the given word ranges and their trailing whitespace from the text."""
    word_starts = np.append(TokenizedTexts([text]).starts, len(text))
    offsets = [0, *word_starts[np.ravel(ranges)], len(text)]
    remaining = b"".join(
        text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
    )
    return remaining.rstrip() if offsets[-2] == len(text) else remaining
