"""An inverted trigram index for finding candidate documents for a regular expression.

Based on Russ Cox, "Regular Expression Matching with a Trigram Index" (2012). Posting lists are
stored as one bitmap per block of 64 documents. They can therefore be intersected with bitwise
operations, and a trigram that occurs in every document is distributed across all tasks.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as regex_syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    lower,
    map_from_entries,
    octet_length,
    pmod,
    shiftright,
    struct,
    substring,
    xxhash64,
    zeroifnull,
)

from labqc.llm.arrays import indices
from labqc.llm.documents import doc_id, repartition_if_small

# A subexpression that expands to more strings than this is treated as unknown text.
MAX_EXPANSIONS = 16

_REPEATS = (
    regex_syntax.MAX_REPEAT,
    regex_syntax.MIN_REPEAT,
    regex_syntax.POSSESSIVE_REPEAT,
)
_ASSERTIONS = (regex_syntax.AT, regex_syntax.ASSERT, regex_syntax.ASSERT_NOT)


@dataclass(frozen=True)
class AllOf:
    """A conjunction (AND) of subqueries."""

    parts: tuple["Query", ...]


@dataclass(frozen=True)
class AnyOf:
    """A disjunction (OR) of subqueries."""

    parts: tuple["Query", ...]


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(())


def build_trigram_query(pattern: str) -> Query:
    """Return a query for the lowercase trigrams every match requires, or ``MATCH_ALL`` if none."""
    return _sequence_to_query(regex_syntax.parse(pattern))


def trigrams_in(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.parts))
    )


def posting_position() -> list[Column]:
    """Return a document's ``block`` and ``bit`` columns. Collisions only add false positives."""
    posting_id = coalesce(doc_id(), xxhash64("text"))
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(posting_id, 64).cast("int")
    )
    return [shiftright(posting_id, 6).alias("block"), bit.alias("bit")]


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Build a ``bitmap`` per ``trigram`` and ``block`` from the bytes of the lowercased texts.

    Persist the result to search the same corpus repeatedly. Otherwise, Spark pushes the trigram
    filter down below the shuffle and builds only the posting lists that a search needs.
    """
    content = lower("text").cast("binary").alias("content")
    rows = repartition_if_small(docs.select("doc_id", "text")).select(
        *posting_position(), content
    )
    exploded = rows.withColumn("start", explode(indices(octet_length("content") - 2)))
    trigram = substring("content", col("start") + 1, 3).cast("string").alias("trigram")
    postings = exploded.select(trigram, "block", "bit").groupBy("trigram", "block")
    return postings.agg(bit_or("bit").alias("bitmap"))


def candidate_bitmaps(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return ``candidates``, one bitmap per query, for each ``block`` with any queried trigram."""

    def evaluate(query: Query) -> Column:
        if isinstance(query, str):
            return zeroifnull(col("postings")[query])
        bitmaps = map(evaluate, query.parts)
        if isinstance(query, AllOf):
            return reduce(lambda left, right: left.bitwiseAND(right), bitmaps, lit(-1))
        return reduce(lambda left, right: left.bitwiseOR(right), bitmaps)

    query_trigrams = sorted(set().union(*map(trigrams_in, queries)))
    postings = map_from_entries(collect_list(struct("trigram", "bitmap"))).alias(
        "postings"
    )
    blocks = (
        index.filter(col("trigram").isin(query_trigrams)).groupBy("block").agg(postings)
    )
    return blocks.select("block", array(*map(evaluate, queries)).alias("candidates"))


def _sequence_to_query(sequence: Iterable) -> Query:
    """Convert a parsed regex sequence to a query, tracking the possible two-character suffixes."""
    clauses, suffixes = [], {""}
    for opcode, operand in sequence:
        expansions, is_exact = _expand_element(opcode, operand), True
        if expansions is None and opcode in _REPEATS and operand[0]:
            expansions, is_exact = (
                _expand_sequence(list(operand[2]) * min(operand[0], 3)),
                False,
            )
        if expansions is None or len(suffixes) * len(expansions) > MAX_EXPANSIONS:
            suffixes = {""}
        if expansions is None:
            clauses.append(_element_to_query(opcode, operand))
            continue
        strings = sorted(
            {suffix + expansion for suffix in suffixes for expansion in expansions}
        )
        clauses.append(
            _any_of(_all_of(s[i : i + 3] for i in range(len(s) - 2)) for s in strings)
        )
        suffixes = {s[-2:] for s in strings} if is_exact else {""}
    return _all_of(clauses)


def _element_to_query(opcode: int, operand) -> Query:
    if opcode is regex_syntax.SUBPATTERN:
        return _sequence_to_query(operand[-1])
    if opcode is regex_syntax.BRANCH:
        return _any_of(map(_sequence_to_query, operand[1]))
    return (
        _sequence_to_query(operand[2])
        if opcode in _REPEATS and operand[0]
        else MATCH_ALL
    )


def _expand_element(opcode: int, operand) -> set[str] | None:
    """Return the lowercase strings an element matches, or None if too many or not all ASCII."""
    if opcode is regex_syntax.LITERAL:
        return {chr(operand).lower()} if operand < 128 else None
    if opcode is regex_syntax.RANGE and operand[1] < 128:
        return {chr(code).lower() for code in range(operand[0], operand[1] + 1)}
    if opcode is regex_syntax.IN:
        return _union_expansions(_expand_element(*member) for member in operand)
    if opcode is regex_syntax.BRANCH:
        return _union_expansions(map(_expand_sequence, operand[1]))
    if opcode is regex_syntax.SUBPATTERN:
        return _expand_sequence(operand[-1])
    if opcode in _REPEATS and operand[1] <= MAX_EXPANSIONS:
        return _union_expansions(
            _expand_sequence(list(operand[2]) * n)
            for n in range(operand[0], operand[1] + 1)
        )
    return {""} if opcode in _ASSERTIONS else None


def _expand_sequence(sequence: Iterable) -> set[str] | None:
    strings = {""}
    for element in sequence:
        expansions = _expand_element(*element)
        if expansions is None or len(strings) * len(expansions) > MAX_EXPANSIONS:
            return None
        strings = {prefix + expansion for prefix in strings for expansion in expansions}
    return strings


def _union_expansions(alternatives: Iterable[set[str] | None]) -> set[str] | None:
    alternatives = list(alternatives)
    strings = None if None in alternatives else set().union(*alternatives)
    return strings if strings and len(strings) <= MAX_EXPANSIONS else None


def _all_of(clauses: Iterable[Query]) -> Query:
    nested = (
        clause.parts if isinstance(clause, AllOf) else [clause] for clause in clauses
    )
    distinct = tuple(dict.fromkeys(clause for group in nested for clause in group))
    return distinct[0] if len(distinct) == 1 else AllOf(distinct)


def _any_of(clauses: Iterable[Query]) -> Query:
    distinct = tuple(dict.fromkeys(clauses))
    if MATCH_ALL in distinct:
        return MATCH_ALL
    return distinct[0] if len(distinct) == 1 else AnyOf(distinct)
