"""Benchmark decontamination that also catches questions with other numbers, names or units.

Texts become *templates*: lower-cased words without punctuation, in which numbers, names and units
are typed placeholders. Windows of the templates are hash-joined with those of the benchmark, and
windows that line up with one item form a match. A match counts if it is long enough and fills its
*slots* consistently: where the item repeats a name, number or unit, so does the document.

Everything here is a built-in Spark expression.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    arrays_zip,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    get,
    greatest,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from lapsewatch.sources.scratch import checkpoint, materialize

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
# A run of letters, or a number with its thousands separators and decimals.
TOKEN_PATTERN = r"[\p{L}\p{M}]+|[0-9]+(?:,[0-9]{3}){0,6}(?:\.[0-9]+)?"

# English numbers written as words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, money and proportion. Only recognised after a number.
UNIT_SYMBOLS = "mm cm m km ft feet inches mg g kg lb lbs oz ml l s min h hr mph kph percent".split()
UNIT_NOUNS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch foot yard mile
    gram kilogram ounce pound ton tonne milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year dollar cent euro rupee yen degree
""".split()
UNITS = [*UNIT_SYMBOLS, *UNIT_NOUNS, *(f"{noun}s" for noun in UNIT_NOUNS)]

# English words that often start a sentence. Any other capitalised word is treated as a name.
SENTENCE_OPENERS = """
    the an this that these those there it he she they we you his her their its our my if when what
    which who why how where in on at for to of by with from after before as and but or so then each
    every is are was were do does did can find let given suppose calculate
""".split()


@dataclass(frozen=True)
class MatchRules:
    """Settings that determine when a document matches a benchmark item."""

    # Tokens per window. A shorter item forms a single window and must match in full.
    window: int = 8
    # Minimum number of tokens the aligned windows must cover, unless they cover the whole item.
    min_tokens: int = 13
    # Items with fewer tokens are skipped, because ordinary prose would match them.
    min_item_tokens: int = 4
    # Minimum fraction of slots that must agree with a single substitution of the item's values.
    min_consistency: float = 0.8
    # Benchmark windows (about 250 bytes each) per broadcast block. Each block takes one pass over
    # the documents, which is far cheaper than shuffling a window for every word.
    block_windows: int = 1_000_000


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules = MatchRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document id and matching item in ``benchmark`` (``item_id``, ``text``).

    ``matched_tokens``, ``coverage`` of the item, ``slot_consistency`` and ``reparameterised`` (any
    slot value differs) describe the longest match. Null and empty texts never match. Duplicate rows
    in either input do not affect the result, and a null id is treated like any other id.
    """
    index = checkpoint(_benchmark_windows(benchmark, rules))
    n_windows, widths = index.agg(count("*"), collect_set(size("item_values"))).first()
    texts = docs.select(col(id_column).alias("doc_id"), col(text_column).alias("text"))
    width = explode(lit(sorted(widths) or [rules.window]))
    windows = _token_windows(_with_template(texts).withColumn("width", width)).select(
        "key",
        "doc_id",
        "start",
        *(_slice_window(name).alias(name) for name in ("template", "values")),
    )
    n_blocks = n_windows // rules.block_windows + 1
    block_id = pmod(xxhash64("item_id", "item", "item_start", "key"), lit(n_blocks))
    blocks = (broadcast(index.where(block_id == i)) for i in range(n_blocks))
    hits = reduce(
        DataFrame.union, (checkpoint(windows.join(block, "key")) for block in blocks)
    )

    is_long_enough = col("matched_tokens") >= least(
        lit(rules.min_tokens), "item_tokens"
    )
    is_consistent = col("slot_consistency") >= rules.min_consistency
    matches = _matches(hits).where(is_long_enough & is_consistent)
    coverage = (col("matched_tokens") / col("item_tokens")).alias("coverage")
    longest_match = F.max(
        struct("matched_tokens", coverage, "slot_consistency", "reparameterised")
    )
    leaks = matches.groupBy("doc_id", "item_id").agg(longest_match.alias("longest"))
    return leaks.select(col("doc_id").alias(id_column), "item_id", "longest.*")


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules = MatchRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Annotate each row with a summary of the :func:`find_leaks` results for its id.

    Adds ``contaminated``, the sorted ``item_ids``, the maximum ``coverage`` (0 if clean) and
    whether any leak is ``reparameterised``. Rows with the same id are evaluated together.
    """
    leaks = find_leaks(docs, benchmark, rules, id_column, text_column)
    summary = struct(
        sort_array(collect_list("item_id")).alias("item_ids"),
        F.max("coverage").alias("coverage"),
        bool_or("reparameterised").alias("reparameterised"),
    )
    # Materialize the summaries so Spark knows their size and can avoid shuffling the documents.
    summaries = materialize(
        leaks.groupBy(id_column).agg(summary.alias("contaminated")), "leaks"
    )
    docs = docs.drop("contaminated", "item_ids", "coverage", "reparameterised")
    joined = docs.join(
        summaries, docs[id_column].eqNullSafe(summaries[id_column]), "left"
    )
    return joined.select(
        docs["*"],
        summaries.contaminated.isNotNull().alias("contaminated"),
        coalesce(summaries.contaminated.item_ids, array()).alias("item_ids"),
        coalesce(summaries.contaminated.coverage, lit(0.0)).alias("coverage"),
        coalesce(summaries.contaminated.reparameterised, lit(False)).alias(
            "reparameterised"
        ),
    )


def _with_template(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with its lower-cased tokens (``values``), ``template`` and ``is_slot``."""
    values = col("values")

    def is_number(value: Column) -> Column:
        return (value < "a") | value.isin(NUMBER_WORDS)

    def normalise_token(token: Column, position: Column) -> Column:
        value = get(values, position)
        is_capitalised = (token != value) & token.rlike(r"^\p{Lu}\p{Ll}")
        return (
            when(is_number(value), NUMBER)
            .when(value.isin(UNITS) & is_number(get(values, position - 1)), UNIT)
            .when(is_capitalised & ~value.isin(SENTENCE_OPENERS), NAME)
            .otherwise(value)
        )

    # The sharp s upper-cases to SS, so case-fold it before comparing.
    text = replace("text", lit("ß"), lit("ss"))
    return (
        texts.withColumn("tokens", regexp_extract_all(text, lit(TOKEN_PATTERN), 0))
        .withColumn("values", transform("tokens", lambda token: lower(token)))
        .withColumn("template", transform("tokens", normalise_token))
        .withColumn(
            "is_slot", transform("template", lambda token: token.startswith("<"))
        )
        .drop("text", "tokens")
    )


def _token_windows(templates: DataFrame) -> DataFrame:
    """Return one row per sliding window of ``width`` tokens, with its ``start`` and join ``key``.

    A window that is mostly slots would match any list of numbers or names, so it is keyed on its
    values instead of its template and only matches verbatim.
    """
    last_start = size("values") - col("width") + 1
    starts = when(last_start >= 1, sequence(lit(1), last_start))
    n_slots = size(array_remove(_slice_window("is_slot"), False))
    join_key = when(n_slots * 3 > col("width") * 2, xxhash64(_slice_window("values")))
    join_key = join_key.otherwise(xxhash64(_slice_window("template")))
    return templates.withColumn("start", explode(starts)).withColumn("key", join_key)


def _slice_window(array_column: str) -> Column:
    return F.slice(array_column, col("start"), col("width"))


def _benchmark_windows(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    """Return the distinct windows of each benchmark item, both as written and lower-cased.

    The lower-cased variant matches single-case text, in which names cannot be detected.
    """
    variants = explode(array("text", lower("text"))).alias("text")
    items = _with_template(
        benchmark.select("item_id", xxhash64("text").alias("item"), variants)
    )
    items = items.withColumn("width", least(size("values"), lit(rules.window)))
    return (
        _token_windows(items.where(size("values") >= rules.min_item_tokens))
        .select(
            "key",
            "item_id",
            "item",
            size("values").alias("item_tokens"),
            col("start").alias("item_start"),
            _slice_window("values").alias("item_values"),
        )
        .distinct()
    )


def _matches(hits: DataFrame) -> DataFrame:
    """Merge window hits by document, item and offset, and score each match's slot consistency."""
    aligned_tokens = arrays_zip(
        sequence("item_start", col("item_start") + size("values") - 1).alias(
            "position"
        ),
        col("template").alias("kind"),
        col("item_values").alias("original"),
        col("values").alias("found"),
    )
    offset = (col("start") - col("item_start")).alias("offset")
    matches = (
        hits.select(
            "doc_id", "item_id", "item", "item_tokens", offset, explode(aligned_tokens)
        )
        .groupBy("doc_id", "item_id", "item", "item_tokens", "offset")
        .agg(collect_set("col").alias("covered"))
        .withColumn(
            "slots", F.filter("covered", lambda token: token.kind.startswith("<"))
        )
        .withColumn("names", F.filter("slots", lambda token: token.kind == NAME))
    )

    def count_distinct(array_column: str, *fields: str) -> Column:
        keys = transform(
            array_column, lambda token: array(*(token[field] for field in fields))
        )
        return size(array_distinct(keys))

    # An item value must not map to multiple substitutes, nor two names to the same substitute.
    n_one_to_many = count_distinct("slots", "original", "found") - count_distinct(
        "slots", "original"
    )
    n_many_to_one = count_distinct("names", "original", "found") - count_distinct(
        "names", "found"
    )
    n_slots = greatest(size("slots"), lit(1))
    return matches.withColumns(
        {
            "matched_tokens": count_distinct("covered", "position"),
            "slot_consistency": greatest(
                n_slots - n_one_to_many - n_many_to_one, lit(0)
            )
            / n_slots,
            "reparameterised": exists(
                "slots", lambda token: token.original != token.found
            ),
        }
    )
