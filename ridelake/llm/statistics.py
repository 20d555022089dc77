"""Plain counts over whole texts, the inputs of the quality rules and the quality model."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelake.llm.common import slices
from ridelake.llm.textblock import BLANKS, LINES, TextBlock, per_text, repeated, windows


def _bytes(chars: str) -> np.ndarray:
    return np.isin(np.arange(256), list(chars.encode()))


SYMBOLS = _bytes("#*$%&|<>")
UPPER = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
DIGITS = _bytes("0123456789")
MARKS = _bytes(".,;:!?")
SHOUTS = _bytes("!?")
#: Every byte but those that continue a character of several bytes.
FIRST_BYTES = (np.arange(256) & 0xC0) != 0x80

COUNTS = (
    "n_chars", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_distinct", "n_upper", "n_digits", "n_marks", "n_shouts",
)
COUNTS_TYPE = "struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ">"
WINDOW = 5


def count_block(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts of a run of texts. Words are parted by blanks; a window is five words in a row.

    ``n_repeat_words`` counts the words covered by windows that occur twice or more in their
    text, ``n_dup_lines`` the lines with a word that equal an earlier line.
    """
    block = TextBlock(texts)
    start, end, text_no = block.runs(BLANKS)
    words = block.hashes(start, end)
    grams, at = windows(words, text_no, WINDOW)
    twice, _ = repeated(grams, text_no[at])
    cover = np.zeros(len(words) + WINDOW, np.int64)
    np.add.at(cover, at[twice], 1)
    np.add.at(cover, at[twice] + WINDOW, -1)
    covered = np.cumsum(cover)[: len(words)] > 0

    line_start, line_end, line_text = block.runs(LINES)
    filled = np.zeros(len(block.data) + 1, np.int64)
    np.cumsum(BLANKS[block.data], out=filled[1:])
    worded = filled[line_end] > filled[line_start]
    line_start, line_end, line_text = line_start[worded], line_end[worded], line_text[worded]
    _, again = repeated(block.hashes(line_start, line_end), line_text)
    _, seen = repeated(words, text_no)

    n = block.n
    return {
        "n_chars": block.count(FIRST_BYTES),
        "n_words": per_text(np.ones(len(words)), text_no, n),
        "word_chars": block.count(BLANKS & FIRST_BYTES),
        "n_symbols": block.count(SYMBOLS),
        "n_dup_lines": per_text(again, line_text, n),
        "n_repeat_words": per_text(covered, text_no, n),
        "n_lines": per_text(np.ones(len(line_text)), line_text, n),
        "n_distinct": per_text(~seen, text_no, n),
        "n_upper": block.count(UPPER),
        "n_digits": block.count(DIGITS),
        "n_marks": block.count(MARKS),
        "n_shouts": block.count(SHOUTS),
    }


def text_counts(text: Column) -> Column:
    """A struct of the counts of ``text`` (``COUNTS``); a null text has no words."""

    @F.arrow_udf(COUNTS_TYPE)
    def count(texts: pa.Array) -> pa.Array:
        parts = [count_block(x) for x in slices(texts)]
        columns = [np.concatenate([p[c] for p in parts] or [np.zeros(0, np.int64)]) for c in COUNTS]
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=list(COUNTS))

    return count(text)


def shares(counts: Column) -> dict[str, Column]:
    """Measures that don't grow with the length of a text, from its counts."""
    c = counts.getField
    words, chars = F.greatest(c("n_words"), F.lit(1)), F.greatest(c("n_chars"), F.lit(1))
    return {
        "log_words": F.log1p(c("n_words").cast("double")),
        "word_length": c("word_chars") / words,
        "symbols": c("n_symbols") / words,
        "repeated_words": c("n_repeat_words") / words,
        "repeated_lines": c("n_dup_lines") / F.greatest(c("n_lines"), F.lit(1)),
        "distinct_words": c("n_distinct") / words,
        "capitals": c("n_upper") / chars,
        "digits": c("n_digits") / chars,
        "marks": c("n_marks") / words,
        "shouts": c("n_shouts") / words,
        "words_a_line": F.log1p(c("n_words") / F.greatest(c("n_lines"), F.lit(1))),
    }
