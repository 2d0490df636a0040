"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash
functions and are interleaved with one bit per language in every slot, so the AND of an n-gram's
slots is a bitmask of the languages that contain it. A text is assigned the language with the most
hits, after correcting for each filter's expected false positives.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, lit

from lapsewatch.llm.bloom import MAX_FILTER_BYTES, collect_bits, probe_slots
from lapsewatch.llm.tasks import chunked_udf, map_chunks, to_utf8_bytes
from lapsewatch.sources.scratch import checkpoint

UNDETERMINED = "und"
MAX_LANGUAGES = 1024
# Together these give a false positive rate of about 1.4% in the fullest filter.
N_PROBES, SLOTS_PER_NGRAM = 2, 16
# Each word's n-grams are computed once per chunk, using about 30 times the chunk size in memory.
CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language.

    ``masks[p, s]`` holds slot ``s`` of the filters for languages ``8p`` to ``8p + 7``.
    """

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray


def fit_language_filters(
    labelled_docs: DataFrame,
    orders: Sequence[int] = (2, 3, 4, 5),
    min_frequency: float = 1e-7,
    min_ratio: float = 0.1,
    max_bytes: int = MAX_FILTER_BYTES,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageFilters:
    """Fit the Bloom filters on all rows with a language label. Rows are not deduplicated.

    Real documents quote other languages, so occurrence alone is not enough. An n-gram is
    characteristic of a language if its relative frequency there is at least ``min_frequency`` and
    at least ``min_ratio`` times its highest frequency in any language. The filters never exceed
    ``max_bytes``; a tight limit raises the false positive rate, which the scores correct for.
    """
    orders = tuple(orders)
    if not orders or min(orders) < 1:
        raise ValueError(
            "orders must name at least one n-gram length, and only positive ones"
        )
    language = col(language_column).cast("string").alias("lang")
    examples = labelled_docs.select(
        language, to_utf8_bytes(text_column).alias("text")
    ).dropna()
    count_ngrams = partial(_count_ngrams, orders=orders, word_ranges=_word_ranges())
    counts = map_chunks(
        examples, count_ngrams, "lang string, ngram bigint, n bigint", CHUNK_BYTES
    )
    counts = checkpoint(counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n")))

    totals = dict(sorted(counts.groupBy("lang").sum("n").take(MAX_LANGUAGES + 1)))
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(
            f"{language_column} has more than {MAX_LANGUAGES} distinct values"
        )
    if not totals:
        return LanguageFilters((), orders, np.zeros((0, 1), np.uint8), np.zeros(0))

    language_index = array_position(lit(list(totals)), col("lang")).cast("int") - 1
    frequency = col("n") / get(lit(list(totals.values())), language_index)
    max_frequency = F.max("frequency").over(Window.partitionBy("ngram"))
    selected_ngrams = checkpoint(
        counts.select(
            "ngram", language_index.alias("language"), frequency.alias("frequency")
        )
        .where(col("frequency") >= min_frequency)
        .withColumn("ratio", col("frequency") / max_frequency)
        .where(col("ratio") >= min_ratio)
        .select("ngram", "language")
    )
    masks = _build_bit_sliced_masks(selected_ngrams, len(totals), max_bytes)
    fill_ratios = np.array(
        [(masks[i // 8] >> i % 8 & 1).mean() for i in range(len(totals))]
    )
    return LanguageFilters(tuple(totals), orders, masks, fill_ratios**N_PROBES)


def with_language(
    docs: DataFrame, filters: LanguageFilters, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to each row, using only its text and without a shuffle.

    ``score`` estimates the fraction of the text's n-grams that are characteristic of the predicted
    language. Ties are broken by ascending language name. The result is ``und`` with score 0 if the
    text is null or has no letters, or if ``filters`` has no languages.
    """
    predict = partial(_predict, filters=filters, word_ranges=_word_ranges())
    predict_udf = chunked_udf(
        lambda: predict, "struct<lang: string, score: double>", CHUNK_BYTES
    )
    return docs.withColumn(
        "lang_pred", predict_udf(to_utf8_bytes(text_column))
    ).withColumns({"lang_pred": col("lang_pred.lang"), "score": col("lang_pred.score")})


def _build_bit_sliced_masks(
    ngrams: DataFrame, n_languages: int, max_bytes: int
) -> np.ndarray:
    n_planes = math.ceil(n_languages / 8)
    max_ngrams = ngrams.groupBy("language").count().agg(F.max("count")).first()[0] or 1
    n_slots = max(1, min(SLOTS_PER_NGRAM * max_ngrams, max_bytes // n_planes))

    def compute_bit_positions(chunk: pa.RecordBatch) -> Iterator[list]:
        plane, bit = np.divmod(chunk["language"].to_numpy().astype(np.int64), 8)
        for probe in range(N_PROBES):
            slots = probe_slots(
                chunk["ngram"].to_numpy().view(np.uint64), probe, n_slots
            )
            yield [(plane * n_slots + slots) * 8 + bit]

    masks = collect_bits(
        map_chunks(ngrams, compute_bit_positions, "bit bigint"), 8 * n_planes * n_slots
    )
    return masks[: n_planes * n_slots].reshape(n_planes, n_slots)


def _word_ranges() -> np.ndarray:
    """Return alternating start and end code points of the letter and combining mark ranges."""
    characters = "".join(map(chr, range(sys.maxunicode + 1)))
    return np.ravel(
        [match.span() for match in regex.finditer(r"[\p{L}\p{M}]+", characters)]
    )


def _build_vocabulary(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the vocabulary of ``texts``, and each token's vocabulary index and text index."""
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string(), safe=False))
    encoded_tokens = tokens.flatten().dictionary_encode()
    unique_words = encoded_tokens.dictionary.cast(pa.binary()).to_numpy(
        zero_copy_only=False
    )
    text_indices = np.repeat(np.arange(len(texts)), tokens.value_lengths().to_numpy())
    vocabulary = b" ".join(unique_words).decode(errors="replace").lower().split(" ")
    return vocabulary, encoded_tokens.indices.to_numpy(), text_indices


def _hash_ngrams(
    words: list[str], orders: tuple[int, ...], word_ranges: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram hashes and their word indices for each order. Non-letters act as boundaries."""
    code_points = np.frombuffer(f" {'  '.join(words)} ".encode("utf-32-le"), np.uint32)
    word_ids = np.repeat(
        np.arange(len(words), dtype=np.int32), [len(word) + 2 for word in words]
    )
    run_lengths = np.diff(word_ranges, prepend=0, append=sys.maxunicode + 1)
    is_letter = np.repeat(np.arange(len(run_lengths)) % 2 == 1, run_lengths)[
        code_points
    ]
    code_points = np.where(is_letter, code_points, ord(" "))

    # A word boundary may start or end an n-gram, but cannot appear in the middle.
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    is_valid = is_letter
    for order in range(1, max(orders) + 1):
        hashes = hashes[:-1]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += code_points[order - 1 :]
        if order == 2:
            is_valid = is_letter[:-1] | is_letter[1:]
        elif order > 2:
            is_valid = is_valid[:-1] & is_letter[order - 2 : -1]
        if order in orders:
            yield hashes[is_valid], word_ids[: len(hashes)][is_valid]


def _count_ngrams(
    chunk: pa.RecordBatch, orders: tuple[int, ...], word_ranges: np.ndarray
) -> Iterator[list]:
    for language in chunk["lang"].unique():
        words, token_ids, _ = _build_vocabulary(
            chunk["text"].filter(pc.equal(chunk["lang"], language))
        )
        word_counts = np.bincount(token_ids)
        for hashes, word_ids in _hash_ngrams(words, orders, word_ranges):
            ngrams = pa.array(hashes.view(np.int64)).dictionary_encode()
            counts = np.bincount(ngrams.indices, word_counts[word_ids]).astype(np.int64)
            yield [pa.repeat(language, len(counts)), ngrams.dictionary, counts]


def _predict(
    texts: pa.Array, filters: LanguageFilters, word_ranges: np.ndarray
) -> pa.Array:
    languages = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if filters.languages:
        letter_pattern = regex.compile(r"\p{L}")
        has_letter = [
            bool(letter_pattern.search(text.decode(errors="replace")))
            for text in texts.to_pylist()
        ]
        hit_rates = _corrected_shares(texts, filters, word_ranges)[:, has_letter]
        languages[has_letter] = np.array(filters.languages, object)[
            hit_rates.argmax(axis=0)
        ]
        scores[has_letter] = hit_rates.max(axis=0).clip(0, 1)
    return pa.StructArray.from_arrays(
        [pa.array(languages), pa.array(scores)], ["lang", "score"]
    )


def _corrected_shares(
    texts: pa.Array, filters: LanguageFilters, word_ranges: np.ndarray
) -> np.ndarray:
    """Estimate the n-gram hit rate per language and text, corrected for false positives."""
    words, token_ids, text_indices = _build_vocabulary(texts)
    ngrams = [
        (pa.array(hashes).dictionary_encode(), word_ids)
        for hashes, word_ids in _hash_ngrams(words, filters.orders, word_ranges)
    ]

    def count_per_text(word_id_arrays: Iterable[np.ndarray]) -> np.ndarray:
        ngrams_per_word = sum(
            np.bincount(word_ids, minlength=len(words)) for word_ids in word_id_arrays
        )
        return np.bincount(text_indices, ngrams_per_word[token_ids], len(texts))

    hits = []
    for plane in filters.masks:
        lookups = [
            (_language_masks(hashes, plane), word_ids) for hashes, word_ids in ngrams
        ]
        for bit in range(min(8, len(filters.languages) - len(hits))):
            hits.append(
                count_per_text(
                    word_ids[masks & 1 << bit > 0] for masks, word_ids in lookups
                )
            )
    hit_rates = np.array(hits) / np.maximum(
        count_per_text(word_ids for _, word_ids in ngrams), 1
    )
    false_positive_rates = filters.false_positive_rates[:, None]
    return (hit_rates - false_positive_rates) / np.maximum(
        1 - false_positive_rates, 1e-9
    )


def _language_masks(hashes: pa.DictionaryArray, plane: np.ndarray) -> np.ndarray:
    """Return a bitmask per n-gram of the languages in this plane whose filters contain it."""
    unique_hashes = hashes.dictionary.to_numpy()
    slots = [probe_slots(unique_hashes, probe, len(plane)) for probe in range(N_PROBES)]
    return np.bitwise_and.reduce(plane[np.array(slots)])[hashes.indices.to_numpy()]
