"""Detect benchmark items in a corpus, including copies with changed numbers, names or units.

Items and documents are normalised to *templates*, in which such words are typed placeholders. A
hash join finds the token windows they share. The substitutions within a matching passage must then
be consistent: a question keeps its meaning if Ann becomes Bea throughout, but not if Ann becomes
Bea in one place and Cy in another. Everything here runs as native Spark expressions.

Many items and documents may share boilerplate. Boilerplate that is too short to be a leak by itself
generates no candidate pairs, but still counts towards a leak found through other windows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    array_max,
    array_min,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    flatten,
    inline,
    isnotnull,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from labqc.llm.arrays import merge_spans, indices, let
from labqc.llm.documents import document_key, with_document_key, repartition_if_small
from labqc.operators.joins import join_derived, semi_join
from labqc.sources.workspace import pin

# Token kinds. All except PLAIN are *slots*, which a template replaces with their kind.
PLAIN, NUMBER, NAME, UNIT = range(4)
KIND_BITS = 2
# Kana and Han are written without spaces, so each of their characters is a token.
UNSPACED_SCRIPT_RANGES = r"\u3040-\u30FF\u4E00-\u9FFF"
# A token is a word, a number, a Kana or Han character, or a unit symbol. The rest is ignored.
TOKEN_PATTERN = rf"[\p{{L}}\p{{M}}&&[^{UNSPACED_SCRIPT_RANGES}]]+|\d+(?:[.,]\d+)*+|[{UNSPACED_SCRIPT_RANGES}$€£¥%°]"
CAPITALISED_PATTERN = r"^\p{Lu}\p{M}*\p{Ll}"

# English words for numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half twice
""".split()
# Units of money, length, mass, volume and time: symbols and abbreviations, then regular nouns.
UNIT_SYMBOLS = (
    "$ € £ ¥ % ° percent mm cm m km ft foot feet inch inches mph mg g kg lb lbs oz ml l"
)
UNIT_NOUNS = """
    dollar euro cent millimetre millimeter centimetre centimeter metre meter kilometre kilometer
    yard mile gram kilogram ton tonne ounce pound litre liter cup pint gallon degree second minute
    hour day week month year
"""
UNITS = UNIT_SYMBOLS.split() + [
    noun + suffix for noun in UNIT_NOUNS.split() for suffix in ("", "s")
]
# Words that often start an English sentence or question, so capitalisation does not imply a name.
SENTENCE_START_WORDS = """
    after all an and are as at before but by calculate can did do does each every explain find for
    from given he her his how if in is it let of on she so suppose that the their then there these
    they this to we what when where which who why with write you
""".split()


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds that define a benchmark leak.

    Templates are compared in sliding windows of ``window`` tokens. A window that is mostly slots is
    too generic as a template and must match verbatim. A shorter item forms a single window, and
    items with fewer than ``least_item`` tokens are skipped as inconclusive. A document leaks an
    item if consistent windows cover ``enough_tokens`` of its tokens, or ``enough_share`` of them.
    """

    window: int = 8
    least_item: int = 6
    enough_tokens: int = 13
    enough_share: float = 0.8


DEFAULT_RULE = ContaminationRule()


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = DEFAULT_RULE
) -> DataFrame:
    """Flag whether each row's text leaks any item of ``benchmark`` (``item_id``, ``text``).

    The result has ``doc_id``, ``contaminated``, the leaked ``item_ids``, and the maximum
    ``matched_tokens`` and ``changed_slots`` across those items. Changed slots indicate a question
    with substituted parameters. Punctuation and spacing are ignored, and copies in lower, upper or
    title case are also detected.

    Null and empty texts are clean, as are all texts if the benchmark is empty. Duplicate rows and
    rows with a null id each get a result. A duplicate item counts once, and one with a null id
    still contaminates. Long texts are not truncated, an empty input returns no rows, and extra
    columns are ignored.
    """
    summaries = (
        _find_leaks(docs, benchmark, rule)
        .groupBy("key")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            *(F.max(name).alias(name) for name in ("matched_tokens", "changed_slots")),
        )
    )
    return join_derived(docs.select(document_key()), summaries, ["key"]).select(
        "key.doc_id",
        isnotnull("item_ids").alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        *(zeroifnull(name).alias(name) for name in ("matched_tokens", "changed_slots")),
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = DEFAULT_RULE
) -> DataFrame:
    """Return the rows of ``docs`` that ``flag_contamination`` reports as clean."""
    contaminated_keys = _find_leaks(docs, benchmark, rule).select("key")
    return join_derived(
        with_document_key(docs), contaminated_keys, ["key"], "anti", ["key"]
    ).select("row.*")


def tokens(text: Column) -> Column:
    """Tokenize a text into words, numbers and unit symbols."""
    return regexp_extract_all(coalesce(text, lit("")), lit(TOKEN_PATTERN), 0)


def kind_of(token: Column) -> Column:
    """Classify a token as ``NUMBER``, ``UNIT``, ``NAME`` or ``PLAIN``."""
    word = lower(token)
    is_name = (
        (token != word)
        & token.rlike(CAPITALISED_PATTERN)
        & ~word.isin(SENTENCE_START_WORDS)
    )
    return (
        when(
            F.ascii(token).between(ord("0"), ord("9")) | word.isin(NUMBER_WORDS), NUMBER
        )
        .when(word.isin(UNITS), UNIT)
        .when(is_name, NAME)
        .otherwise(PLAIN)
    )


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return one row per document and leaked item."""
    keyed_docs = repartition_if_small(docs.select("doc_id", "text")).select(
        document_key(), "text"
    )
    items = _items(benchmark, rule)
    item_windows = _hash_item_windows(items, rule.window)
    matches = _find_window_matches(keyed_docs, item_windows, rule.window)
    passages = _with_passages(
        keyed_docs,
        _build_alignments(
            _find_candidate_pairs(matches, item_windows, rule), matches, item_windows
        ),
    )
    positions = _find_consistent_positions(
        join_derived(passages, items.drop("width"), ["item"], "inner")
    )

    changed_position = when(col("is_changed"), col("place"))
    coverage = positions.groupBy("key", "item", "item_id", "length").agg(
        size(collect_set("place")).cast("bigint").alias("matched_tokens"),
        size(collect_set(changed_position)).cast("bigint").alias("changed_slots"),
    )
    return coverage.filter(col("matched_tokens") >= _min_covered_tokens(rule))


def _min_covered_tokens(rule: ContaminationRule) -> Column:
    """Return the minimum token coverage at which an item of this ``length`` counts as leaked."""
    return least(lit(rule.enough_tokens), col("length") * rule.enough_share)


def _items(benchmark: DataFrame, rule: ContaminationRule) -> DataFrame:
    tokenized = benchmark.select(
        "item_id", tokens(col("text")).alias("tokens")
    ).distinct()
    items = tokenized.select(
        xxhash64("item_id", "tokens").alias("item"),
        "item_id",
        transform("tokens", lower).alias("words"),
        transform("tokens", kind_of).alias("kinds"),
        least(size("tokens"), lit(rule.window)).alias("width"),
    )
    return pin(items.filter(size("words") >= max(rule.least_item, 1)))


def _encode_token(token: Column, kind: Column) -> Column:
    """Encode a token as the hash of its lowercase form, with its kind in the lowest bits."""
    return shiftleft(xxhash64(lower(token)), KIND_BITS) + kind


def _windows(df: DataFrame, max_width: int) -> DataFrame:
    """Return a row per sliding window of ``width`` token ``codes``, with ``start`` and two hashes.

    ``wording`` hashes the words. ``window`` hashes the template, or the words if most are slots.
    """
    start, width = col("start"), col("width")
    codes = [
        when(width > i, col("codes")[start + i]).otherwise(0) for i in range(max_width)
    ]
    kinds = [code.bitwiseAND(2**KIND_BITS - 1) for code in codes]
    template = (
        when(k == PLAIN, code).otherwise(k)
        for code, k in zip(codes, kinds, strict=True)
    )
    verbatim_hash = xxhash64(*(shiftright(code, KIND_BITS) for code in codes))
    slot_count = sum((kind != PLAIN).cast("int") for kind in kinds)
    window_hash = when(2 * slot_count <= width, xxhash64(*template)).otherwise(
        verbatim_hash
    )
    exploded = df.withColumn("start", explode(indices(size("codes") - width + 1)))
    return exploded.withColumns({"window": window_hash, "wording": verbatim_hash}).drop(
        "codes"
    )


def _hash_item_windows(items: DataFrame, max_width: int) -> DataFrame:
    """Return every ``window`` hash that a document can match, for each item and ``item_start``."""
    # Names cannot be detected in a copy with different casing, so also hash items without them.
    caseless_codes = transform("words", lambda word: _encode_token(word, kind_of(word)))
    variants = explode(array(zip_with("words", "kinds", _encode_token), caseless_codes))
    item_windows = _windows(items.withColumn("codes", variants), max_width).select(
        explode(array("window", "wording")).alias("window"),
        "item",
        "width",
        size("words").alias("length"),
        col("start").alias("item_start"),
    )
    return pin(item_windows.distinct())


def _find_window_matches(
    keyed_docs: DataFrame, item_windows: DataFrame, max_width: int
) -> DataFrame:
    """Return each document ``window`` that matches any item, with its ``start`` in the document."""
    widths = [width for (width,) in item_windows.select("width").distinct().collect()]
    codes = transform(
        tokens(col("text")), lambda token: _encode_token(token, kind_of(token))
    )
    encoded_docs = keyed_docs.select("key", codes.alias("codes"))
    encoded_docs = encoded_docs.withColumn(
        "width", explode(lit(widths).cast("array<int>"))
    )
    doc_windows = _windows(encoded_docs, max_width).select("key", "window", "start")
    return pin(semi_join(doc_windows, item_windows.select("window")).distinct())


def _find_candidate_pairs(
    matches: DataFrame, item_windows: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return the (``key``, ``item``) pairs that share more than the item's boilerplate.

    Boilerplate is the positions covered by the windows most frequent across items, capped below the
    leak threshold. Every leak has a window that extends beyond them, so none is missed.
    """

    def window_positions(start: Column) -> Column:
        return sequence(start, start + col("width") - 1)

    def extend_boilerplate(boilerplate: Column, start: Column) -> Column:
        extended = array_union(boilerplate, window_positions(start))
        return when(size(extended) < _min_covered_tokens(rule), extended).otherwise(
            boilerplate
        )

    def is_distinctive(window: Column) -> Column:
        return size(array_except(window_positions(window["item_start"]), "stock")) > 0

    window_counts = item_windows.groupBy("window").agg(count("*").alias("uses"))
    windows_by_frequency = sort_array(
        collect_list(struct("uses", "item_start", "window")), False
    )
    distinctive_windows = (
        join_derived(item_windows, window_counts, ["window"])
        .groupBy("item", "width", "length")
        .agg(windows_by_frequency.alias("windows"))
        .withColumn(
            "stock",
            aggregate(
                "windows.item_start", array().cast("array<int>"), extend_boilerplate
            ),
        )
        .select(
            "item",
            explode(F.filter("windows", is_distinctive)["window"]).alias("window"),
        )
    )
    return (
        join_derived(matches, distinctive_windows, ["window"], "inner")
        .select("key", "item")
        .distinct()
    )


def _build_alignments(
    candidates: DataFrame, matches: DataFrame, item_windows: DataFrame
) -> DataFrame:
    """Collect the ``starts`` of matching item windows per document, item and offset (``shift``)."""
    candidate_windows = join_derived(
        candidates, item_windows.drop("length"), ["item"], "inner"
    )
    shared_windows = candidate_windows.join(matches.hint("merge"), ["key", "window"])
    shift = (col("start") - col("item_start")).alias("shift")
    starts = sort_array(collect_set("item_start")).alias("starts")
    return shared_windows.groupBy("key", "item", "width", shift).agg(starts)


def _with_passages(keyed_docs: DataFrame, alignments: DataFrame) -> DataFrame:
    """Add the document tokens that each alignment spans, from its first window to its last."""
    alignment_list = collect_list(struct("item", "width", "shift", "starts")).alias(
        "alignments"
    )
    candidate_docs = join_derived(
        keyed_docs,
        alignments.groupBy("key").agg(alignment_list),
        ["key"],
        "inner",
        ["key"],
    )
    candidate_docs = candidate_docs.select(
        "key", "alignments", tokens(col("text")).alias("tokens")
    )
    first = array_min("starts")
    last = array_max("starts")
    passage = F.slice("tokens", first + col("shift") + 1, last - first + col("width"))
    return candidate_docs.select("key", "tokens", inline("alignments")).select(
        "key", "item", "width", "starts", passage.alias("passage")
    )


def _find_consistent_positions(passages: DataFrame) -> DataFrame:
    """Return each item position (``place``) covered by a window with no conflicting slot.

    A changed slot conflicts if its word maps to a different word at another position, or if it is a
    name and another name maps to the same word.
    """
    width, kinds = col("width"), col("kinds")

    def covered_positions(starts: Column) -> Column:
        spans = merge_spans(starts, width)
        return flatten(transform(spans, lambda s: sequence(s["start"], s["end"] - 1)))

    def build_slot(position: Column) -> Column:
        doc_word = lower(col("passage")[position - col("starts")[0]])
        return struct(
            position.alias("place"),
            col("words")[position].alias("was"),
            doc_word.alias("now"),
        )

    def conflicts_with(slot: Column, other: Column) -> Column:
        same_item_word = slot["was"] == other["was"]
        same_doc_word = slot["now"] == other["now"]
        return when(same_item_word, ~same_doc_word).otherwise(
            same_doc_word & (kinds[slot["place"]] == NAME)
        )

    def consistent_positions(conflicts: Column) -> Column:
        def is_consistent(start: Column) -> Column:
            return ~exists(
                conflicts, lambda slot: slot["place"].between(start, start + width - 1)
            )

        return let(F.filter("starts", is_consistent), covered_positions)

    def check_slots(slots: Column) -> Column:
        changed = F.filter(slots, lambda slot: slot["was"] != slot["now"])
        conflicts = F.filter(
            changed,
            lambda slot: exists(slots, lambda other: conflicts_with(slot, other)),
        )
        positions = let(conflicts, consistent_positions)
        return struct(positions.alias("places"), changed["place"].alias("changed"))

    slots = transform(
        F.filter(covered_positions(col("starts")), lambda i: kinds[i] != PLAIN),
        build_slot,
    )
    id_columns = ["key", "item", "item_id", size(kinds).alias("length")]
    checked = passages.select(*id_columns, inline(transform(array(slots), check_slots)))
    positions = checked.withColumn("place", explode("places"))
    return positions.withColumn("is_changed", array_contains("changed", col("place")))
