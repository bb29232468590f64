"""Native Spark expressions for splitting lines and words and filtering training sentences."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    encode,
    left,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    replace,
    rtrim,
    shiftright,
    split,
    when,
)

# A line must exceed both thresholds to be used as a training sentence.
LINE_LENGTH_THRESHOLD = 20
WORD_COUNT_THRESHOLD = 5


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, replacing each truncated sequence or invalid byte with U+FFFD."""
    return make_valid_utf8(content.cast("string"))


def split_lines(text: Column) -> Column:
    """Split text on CRLF, CR or LF. A trailing line terminator does not add an empty line."""
    body = (
        when(text.endswith("\r\n"), left(text, length(text) - 2))
        .when(text.endswith("\n") | text.endswith("\r"), left(text, length(text) - 1))
        .otherwise(text)
    )
    # Splitting on a single literal character is several times faster than matching a regex.
    return when(text.contains("\r"), split(body, r"\r\n?|\n")).when(
        text != "", split(body, "\n")
    )


def split_words(line: Column) -> Column:
    """Split a line on single spaces, dropping trailing empty fields.

    Leading and interior empty fields count as words. An empty line yields one empty word, and a
    line of only spaces yields none.
    """
    return when(is_only_spaces(line), array()).otherwise(split(rtrim(line), " "))


def word_count(line: Column) -> Column:
    """Count the words ``split_words`` would return, without materializing the array."""
    trimmed = rtrim(line)
    num_spaces = octet_length(trimmed) - octet_length(replace(trimmed, lit(" ")))
    return when(is_only_spaces(line), 0).otherwise(num_spaces + 1).cast("long")


def is_only_spaces(line: Column) -> Column:
    """Return whether a line is non-empty and contains only spaces."""
    return (line != "") & (rtrim(line) == "")


def utf16_length(line: Column) -> Column:
    """Return the length in UTF-16 code units. Characters above U+FFFF count as two."""
    return shiftright(octet_length(encode(line, "UTF-16BE")), 1).cast("long")


def is_sentence(
    line: Column,
    length_threshold: int = LINE_LENGTH_THRESHOLD,
    word_count_threshold: int = WORD_COUNT_THRESHOLD,
) -> Column:
    """Return whether a line exceeds the UTF-16 length and word count thresholds for training."""
    # Code points are cheap to count and never outnumber code units, so few lines are re-encoded.
    is_long_enough = (length(line) > length_threshold) | (
        utf16_length(line) > length_threshold
    )
    return line.isNotNull() & (word_count(line) > word_count_threshold) & is_long_enough
