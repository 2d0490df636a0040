"""Synthetic text generation and brute-force reference implementations of the corpus operators."""

import base64
import os
import random
import re
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
import tiktoken
from xxhash import xxh64_intdigest

from lapsewatch.llm.bpe import SPLIT_PATTERN
from lapsewatch.llm.queries import VOCABULARY
from tests.support import arrow_to_records

DOCS_SCHEMA = "doc_id bigint, text string"
TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def random_text(seed, n_words, alphabet="abcdefghijklmnopqrstuvwxyz"):
    """Generate random words. Different seeds produce texts with almost no overlap."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )
    return " ".join(words)


def stored(data_dir, table, *columns):
    return arrow_to_records(
        pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fingerprint(text, shingle_size=3):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return sum(1 << bit for bit in bits)


def connected_component_labels(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def deduplicate_substrings(docs, window):
    """Return the words of each ``(id, text)``, excluding windows found in a lower-ID document."""
    tokenized_docs = [(doc_id, split_words(text)) for doc_id, text in docs]
    min_doc_ids = {}
    for doc_id, words in sorted(doc for doc in tokenized_docs if doc[0] is not None):
        for start in range(len(words) - window + 1):
            min_doc_ids.setdefault(" ".join(words[start : start + window]), doc_id)

    deduplicated = []
    for doc_id, words in tokenized_docs:
        duplicate_positions = set()
        for start in range(len(words) - window + 1):
            if (
                doc_id is not None
                and min_doc_ids[" ".join(words[start : start + window])] < doc_id
            ):
                duplicate_positions.update(range(start, start + window))
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in duplicate_positions]
        )
    return deduplicated


def build_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def _load_corpus_encoding():
    lines = Path(os.environ["TOKENIZER_DIR"], VOCABULARY).read_bytes().splitlines()
    return build_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


def token_ids(text):
    return _load_corpus_encoding().encode_ordinary(text or "")


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
