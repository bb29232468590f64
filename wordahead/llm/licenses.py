"""Licence recognition by sentence rules, in built-in functions only and without a shuffle.

A text is cut into sentences, those with legal words are normalised and mapped to identifiers, and
ordered rules are matched against that sequence (German, Manabe and Inoue, 2010). A legal sentence
that is not known stays in the sequence, so a licence with an added condition is not mistaken for
the original.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    concat,
    flatten,
    lit,
    lower,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from wordahead.llm.frames import let, pack_columns, unpack_columns
from wordahead.llm.license_rules import LEGAL_KEYWORD_STEMS, RULES, SENTENCE_PATTERNS

UNKNOWN = "unknown"

# Single line breaks do not end a sentence, as licence texts are usually wrapped.
_SENTENCE_END = r"[.!?](?<!\bv\.)(?<!\binc\.)[\"')]*\s|\n[ \t\r#*/;-]*\n"


def normalise(sentence: Column) -> Column:
    """Reduce a lower-case sentence to its words, without comment marks or variant spellings."""
    words = trim(regexp_replace(sentence, r"[^\p{L}\p{N}©]+", " "))
    spelled = replace(words, lit("licenc"), lit("licens"))
    return regexp_replace(spelled, r"(?: |(?<=gpl))v ?(?=\d)", " version ")


def sentence_ids(
    text: Column,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    stems: Sequence[str] = LEGAL_KEYWORD_STEMS,
) -> Column:
    """The identifiers of a text's legal sentences in order; several if one sentence holds more."""

    def is_legal(passage: Column) -> Column:
        return reduce(or_, (passage.contains(stem) for stem in stems))

    def identify(sentence: Column) -> Column:
        def hit(name: str, pattern: str) -> Column:
            place = regexp_instr(sentence, lit(rf"(?<![^ ])(?:{pattern})(?![^ ])"))
            return struct(place.alias("place"), lit(name).alias("name"))

        hits = array(*(hit(*known) for known in sentences.items()))
        names = sort_array(F.filter(hits, lambda found: found["place"] > 0))["name"]
        return let(
            names, lambda ids: when(size(ids) > 0, ids).otherwise(lit([UNKNOWN]))
        )

    def of_lower_case(lowered: Column) -> Column:
        legal = F.filter(split(lowered, _SENTENCE_END), is_legal)
        ids = flatten(transform(transform(legal, normalise), identify))
        return when(is_legal(lowered), ids).otherwise(array())

    return let(lower(text), of_lower_case)


def match_rules(
    ids: Column, rules: Sequence[tuple[str, Sequence[str]]] = RULES
) -> Column:
    """The distinct licences, sorted, whose sentences stand next to each other in ``ids``."""
    names = lit([name for name, _ in rules])
    spellings = lit(["".join(f"<{step}>" for step in steps) for _, steps in rules])

    def state(unused: Column, found: Column) -> Column:
        return struct(unused.alias("unused"), found.alias("found"))

    def apply(so_far: Column, rule: Column) -> Column:
        unused, found = so_far["unused"], so_far["found"]
        matched = state(
            replace(unused, rule["spelling"], lit("<>")),
            array_append(found, rule["name"]),
        )
        return when(unused.contains(rule["spelling"]), matched).otherwise(so_far)

    nothing = array().cast("array<string>")
    start = state(concat(lit("<"), array_join(ids, "><"), lit(">")), nothing)
    ordered = arrays_zip(names.alias("name"), spellings.alias("spelling"))
    found = sort_array(array_distinct(aggregate(ordered, start, apply)["found"]))
    return when(size(ids) > 0, found).otherwise(nothing)


def scan_licenses(
    documents: DataFrame,
    text_column: str = "text",
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[tuple[str, Sequence[str]]] = RULES,
    stems: Sequence[str] = LEGAL_KEYWORD_STEMS,
) -> DataFrame:
    """Add ``licenses``, the ``sentence_ids`` behind them, and a ``license_status`` to every row.

    The status is ``identified``, ``unknown`` (legal wording that meets no rule, worth a person's
    look) or ``none``, as for null and empty texts. Each row is judged alone, on its whole text.
    """
    rows = pack_columns(documents, ids=sentence_ids(col(text_column), sentences, stems))
    rows = rows.withColumn("licenses", match_rules(col("ids"), rules))
    status = (
        when(size("licenses") > 0, "identified")
        .when(size("ids") > 0, UNKNOWN)
        .otherwise("none")
    )
    added = {
        "licenses": col("licenses"),
        "sentence_ids": col("ids"),
        "license_status": status,
    }
    return unpack_columns(rows, added)
