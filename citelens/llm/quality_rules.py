"""Line-first document cleaning.

Every line must be running text: it ends like a sentence, goes on in a next line that does, or is
long and reads like one.  It must not be a row of links or table cells, must not be boilerplate,
and must not repeat an earlier line of its document.
Failing lines are removed, and a document that loses too much of its text is rejected.  Document
rules that need the whole text (too few words, too many repeated five-word windows) come on top.

Everything is decided inside one document, so the operator is one Arrow pass without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MAX_LOST_PERCENT = 40
WINDOW = 5
#: Odd multiplier of the rolling window hash.
ROLL = np.int64(0x5851F42D4C957F2D)

SYMBOLS = "#*$%&|<>"
#: Sentence marks of Latin and Greek, Armenian, Arabic and Urdu, Syriac, N'Ko, Indic, Tibetan,
#: Burmese, Ethiopic, Khmer, Mongolian and East Asian texts.
MARKS = ".!?…:;‼⁇⁈⁉‽·\u037e" "։՜՞" "؟؛۔" "܀܁܂" "߹" "।॥෴᱾᱿" "།༎" "။" "።፧፨" "។៕" "᠃᠉" "。｡．！？：；"
#: What a line of running text ends with, quotes and brackets after it included.
SENTENCE_END = re.compile(rf"""[{MARKS}]['"”’“‘»«›‹)\]」』）》〉】〕]*$""")
#: Words, and in scripts that leave no space between words (Thai to Burmese, Khmer, East Asian
#: ones without Hangul) pairs of characters.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff"
WORD = re.compile(rf"[{UNSPACED}]{{1,2}}|[^\s{UNSPACED}]+")
#: Words from which a line without a sentence mark can be running text.
LONG_LINE = 10
#: Characters from which the longest line of a paragraph can be the width that it is wrapped to.
LEAST_WIDTH = 30
#: Separators between links, breadcrumbs or table cells.
SEPARATORS = (" | ", " > ", " » ", " · ", " • ", " :: ", " -> ")
#: Phrases of cookie notices, sign-in prompts and page footers, in lower case.
BOILERPLATE = (
    "all rights reserved", "accept cookies", "accept all cookies", "cookie policy",
    "cookie settings", "privacy policy", "terms of use", "terms of service",
    "enable javascript", "sign in", "log in", "click here", "lorem ipsum")
#: The phrases as whole words: "design in" and "blog in" hold none.
BOILERPLATE_WORDS = re.compile(rf"(?<![\w-])(?:{'|'.join(BOILERPLATE)})(?![\w-])")
#: A line is boilerplate where its phrases make up one part in so many, or more.
BOILERPLATE_PART = 3

REPORT = pa.struct([
    ("clean_text", pa.string()), ("n_words", pa.int64()), ("word_chars", pa.int64()),
    ("n_symbols", pa.int64()), ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()),
    ("n_lines", pa.int64()), ("n_removed_lines", pa.int64()), ("base_failed", pa.bool_()),
    ("kept", pa.bool_())])


def is_boilerplate(line: str) -> bool:
    """Whether a large part of a line is boilerplate; prose may mention such a phrase."""
    line = line.strip().lower()
    return BOILERPLATE_PART * sum(map(len, BOILERPLATE_WORDS.findall(line))) >= len(line)


def has_mark(line: str) -> bool:
    return bool(SENTENCE_END.search(line.rstrip()[-8:]))


def is_sentence(line: str) -> bool:
    """Whether a line ends like a sentence, or is long and reads like one.

    Then most words start with a small letter, or one of a script without capitals, and few words
    repeat the one before.
    """
    if has_mark(line):
        return True
    words = WORD.findall(line)
    small = sum(word[0].isalpha() and not word[0].isupper() for word in words)
    stutters = sum(map(eq, words, words[1:]))
    return len(words) >= LONG_LINE and 2 * small > len(words) > 5 * stutters


def is_wrapped(line: str, following: str, width: int) -> bool:
    """Whether a line breaks because the next word does not fit; a tenth of the width may stay free."""
    word = WORD.search(following)
    return width >= LEAST_WIDTH and 10 * (len(line.rstrip()) + 1 + len(word[0])) > 9 * width


def find_sentences(lines: list[str]) -> list[bool]:
    """Which lines are sentences, alone or joined with the lines that they are wrapped to."""
    found = list(map(is_sentence, lines))
    if all(found):
        return found
    start = 0
    for end, line in enumerate([*lines, ""]):
        if not line.strip():  # lines from start to end are a paragraph
            width = max((len(x.rstrip()) for x in lines[start:end]), default=0)
            for i in range(start, end):
                if i + 1 == end or has_mark(lines[i]) or not is_wrapped(*lines[i:i + 2], width):
                    if not all(found[start:i + 1]) and is_sentence(" ".join(lines[start:i + 1])):
                        found[start:i + 1] = [True] * (i + 1 - start)
                    start = i + 1
            start = end + 1
    return found


def line_fails(line: str, has_phrases: bool) -> bool:
    """Whether a line is links, table cells, symbols or, with ``has_phrases``, boilerplate."""
    if sum(map(line.count, SEPARATORS)) >= 2 or has_phrases and is_boilerplate(line):
        return True
    return 10 * sum(map(line.count, SYMBOLS)) > len(line.rstrip())


def repeated_words(words: list[bytes]) -> int:
    """Words covered by five-word windows that occur at least twice."""
    if len(words) <= WINDOW:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words))
    rolled = hashes[:len(words) - WINDOW + 1].copy()
    for i in range(1, WINDOW):
        rolled *= ROLL
        rolled += hashes[i:len(rolled) + i]
    rolled.sort()
    if not (rolled[1:] == rolled[:-1]).any():  # most texts: no two windows can be equal
        return 0
    first: dict[tuple, int] = {}
    hits = set()
    for at, window in enumerate(zip(*(words[i:] for i in range(WINDOW)))):
        seen = first.setdefault(window, at)
        if seen != at:
            hits.update((seen, at))
    covered, reach = 0, 0
    for at in sorted(hits):
        covered += at + WINDOW - max(at, reach)
        reach = at + WINDOW
    return covered


def judge(text: str | None) -> tuple:
    """The report of one text, in the order of ``REPORT``."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()  # bytes split at space, tab, line feed, VT, FF and CR only
    n_words = len(words)
    continuation = len(raw) - len(text)
    word_chars = sum(map(len, words)) - continuation
    symbols = sum(map(text.count, SYMBOLS))
    has_phrases = any(map(text.lower().__contains__, BOILERPLATE))
    seen: set[str] = set()
    good, lines, repeats, good_chars, all_chars = [], 0, 0, 0, 0
    all_lines = text.split("\n")
    for line, sentence in zip(all_lines, find_sentences(all_lines)):
        if not line.strip(" \t\n\v\f\r"):
            good.append(line)
            continue
        lines += 1
        all_chars += len(line)
        if line in seen:
            repeats += 1
            continue
        seen.add(line)
        if sentence and not line_fails(line, has_phrases):
            good.append(line)
            good_chars += len(line)
    removed = lines - sum(1 for x in good if x.strip(" \t\n\v\f\r"))
    repeated = repeated_words(words)
    failed = n_words < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n_words
    kept = not failed and 100 * (all_chars - good_chars) <= MAX_LOST_PERCENT * all_chars
    return ("\n".join(good), n_words, word_chars, symbols, repeats, repeated, lines, removed,
            failed, kept)


def _judging(column: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def judge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [judge(text.as_py()) for text in batch.column("text")]
            fields = [pa.array(values, field.type) for values, field in
                      zip(zip(*rows) if rows else [()] * REPORT.num_fields, REPORT)]
            report = pa.StructArray.from_arrays(fields, fields=list(REPORT))
            yield pa.RecordBatch.from_arrays([*batch.columns, report],
                                             names=[*batch.schema.names, column])
    return judge_batches


def clean_documents(docs: DataFrame, column: str = "report") -> DataFrame:
    """Add a struct ``column`` to every row of ``docs``: cleaned text, counts and verdict.

    Only ``text string`` is read; other columns pass through, and one that is already named
    ``column`` is replaced.  A null text counts as empty; texts of fewer than ten words are
    rejected; repeated rows are judged alike.
    """
    docs = docs.drop(column)
    schema = StructType([*docs.schema, StructField(column, from_arrow_type(REPORT))])
    return docs.mapInArrow(_judging(column), schema)


def keep_clean(docs: DataFrame) -> DataFrame:
    """The documents that pass, with failing lines removed from ``text`` and ``n_chars`` to match."""
    column = "_".join(["report", *docs.columns])  # a name that no column has
    passed = clean_documents(docs, column).filter(F.col(column).kept)
    text = F.col(column).clean_text
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return passed.select(*(new[c].alias(c) if c in new else passed[c] for c in docs.columns))
