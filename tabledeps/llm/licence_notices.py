"""Licence notices in texts: where they stand, what they name, and how much they ask of a reuser.

An Aho-Corasick automaton finds notice phrases and identifier tags in one pass
over the words of a text.  The licence expression behind a tag, such as
``(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND BSD-3-Clause``, is
evaluated by a shunting-yard parser: a choice asks what its mildest side asks,
a conjunction what its strictest side asks, and an exception softens copyleft.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What a licence asks of those who reuse a text, from nothing (0) to not reusing it at all (1).
DUTIES = {
    "0bsd": 0.0,
    "agpl": 0.8,
    "all-rights-reserved": 1.0,
    "apache": 0.2,
    "bsd": 0.2,
    "cc-by": 0.2,
    "cc-by-nc": 0.9,
    "cc-by-nc-nd": 0.9,
    "cc-by-nc-sa": 0.9,
    "cc-by-nd": 0.9,
    "cc-by-sa": 0.6,
    "cc0": 0.0,
    "epl": 0.4,
    "gfdl": 0.6,
    "gpl": 0.6,
    "isc": 0.2,
    "lgpl": 0.4,
    "mit": 0.2,
    "mpl": 0.4,
    "public-domain": 0.0,
    "unlicense": 0.0,
}
OTHER = "other"
UNKNOWN_DUTY = 1.0
SOFTENED_DUTY = 0.4

# Notice phrases as lower-case words, and the licence that each names.
COMMON_PHRASES = {
    "apache license": "apache",
    "cc by": "cc-by",
    "gnu general public license": "gpl",
    "mit license": "mit",
}
PHRASES = COMMON_PHRASES | {
    "all rights reserved": "all-rights-reserved",
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by nc nd": "cc-by-nc-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "dedicated to the public domain": "public-domain",
    "eclipse public license": "epl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "gnu lesser general public license": "lgpl",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
}
TAGS = ("spdx license identifier", "license expression")

_TAGGED = re.compile(rb"(?:spdx-license-identifier|license-expression)[ \t]*:([^\r\n]*)")
_TOKEN = re.compile(r"\s*([()]|[a-z0-9][a-z0-9.+:-]*)")
_VERSION = re.compile(r"(?:-v?\d.*|\+)$")
_BINDING = {"or": 1, "and": 2, "with": 3}
# Upper-case letters become lower-case ones; all other ASCII but digits and letters separates words.
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_WORDS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in _LOWER)
_SPACES = re.compile(rb" {2,}")


def licence_of(identifier: str) -> str:
    """The licence family of a lower-case identifier: ``gpl`` for ``gpl-2.0-only``."""
    family = _VERSION.sub("", identifier)
    return family if family in DUTIES else OTHER


def read_expression(text: str) -> tuple[str, list[str], float] | None:
    """The licence expression that starts a lower-case ``text``: its tokens, its licences, and its duty.

    What follows a complete expression, such as the end of a comment, is left
    out.  Without a complete expression at the start there is no result.
    """
    values: list[float] = []
    waiting: list[str] = []
    tokens: list[str] = []
    licences: set[str] = set()
    operand, at, complete = True, 0, None

    def apply(operator: str) -> None:
        right, left = values.pop(), values.pop()
        if operator == "with":
            values.append(min(left, SOFTENED_DUTY) if left < DUTIES["agpl"] else left)
        else:
            values.append(min(left, right) if operator == "or" else max(left, right))

    while found := _TOKEN.match(text, at):
        token, at = found[1], found.end()
        if operand:
            if token in _BINDING or token == ")":
                break
            if token == "(":
                waiting.append(token)
            else:
                exception = bool(waiting) and waiting[-1] == "with"
                licence = licence_of(token)
                values.append(0.0 if exception else DUTIES.get(licence, UNKNOWN_DUTY))
                if not exception:
                    licences.add(licence)
                operand = False
        elif token == ")":
            while waiting and waiting[-1] != "(":
                apply(waiting.pop())
            if not waiting:
                break
            waiting.pop()
        elif token in _BINDING:
            while waiting and waiting[-1] != "(" and _BINDING[waiting[-1]] >= _BINDING[token]:
                apply(waiting.pop())
            waiting.append(token)
            operand = True
        else:
            break
        tokens.append(token)
        if not operand and "(" not in waiting:
            complete = (len(tokens), sorted(licences), list(values), list(waiting))
    if complete is None:
        return None
    n, names, values, waiting = complete
    while waiting:
        apply(waiting.pop())
    return " ".join(tokens[:n]).replace("( ", "(").replace(" )", ")"), names, values[0]


@lru_cache(maxsize=4)
def _automaton(phrases: tuple[tuple[str, str], ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase, licence in [*phrases, *((tag, None) for tag in TAGS)]:
        automaton.add_word(f" {phrase} ", (phrase.count(" "), phrase, licence))
    automaton.make_automaton()
    return automaton


def find_notices(text: bytes, automaton: ahocorasick.Automaton) -> tuple[int, list[tuple], list[tuple]]:
    """The number of words, the notices ``(word, phrase, licence)`` and the tagged expressions of a text in UTF-8."""
    spaced = _SPACES.sub(b" ", b" " + text.translate(_WORDS) + b" ").decode()
    notices, tagged, seen, word = [], False, 0, -1
    for end, (longer, phrase, licence) in automaton.iter(spaced):
        word += spaced.count(" ", seen, end)
        seen = end
        if licence is None:
            tagged = True
        else:
            notices.append((word - longer, phrase, licence))
    expressions = []
    if tagged:
        values = (read_expression(found[1].decode()) for found in _TAGGED.finditer(text.translate(_LOWER)))
        expressions = [value for value in values if value]
    return spaced.count(" ") - 1, notices, expressions


def scan_licences(
    docs: DataFrame, phrases: dict[str, str] = PHRASES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id, n_words, notices, expressions, licences, duty`` for every row of ``docs``.

    Words are runs of ASCII letters, digits and all non-ASCII characters, with
    A-Z as a-z.  ``notices`` holds every place where the words of a phrase stand
    one after the other: its first word (from 0), the phrase and its licence.
    ``expressions`` holds the licence expressions behind identifier tags.
    ``licences`` are all licences named, sorted.  ``duty`` is the most that any
    notice or expression asks, and 0 without any.

    ``phrases`` maps lower-case words with single spaces to licences; one that
    is not in ``DUTIES`` counts as the strictest.  A null, empty or blank text
    has no words and no notices.  Repeated rows and null ids are scanned like
    others, other columns are ignored, and an empty table gives no rows.
    """
    listed = tuple(sorted(phrases.items()))
    kind = docs.schema[id_col].dataType.simpleString()
    place = pa.struct([("word", pa.int64()), ("phrase", pa.string()), ("licence", pa.string())])
    expression = pa.struct([("expression", pa.string()), ("licences", pa.list_(pa.string())), ("duty", pa.float64())])
    types = [pa.int64(), pa.list_(place), pa.list_(expression), pa.list_(pa.string()), pa.float64()]
    names = ["n_words", "notices", "expressions", "licences", "duty"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(listed)
        for batch in batches:
            rows = []
            for text in batch.column(1).cast(pa.large_binary()):
                words, notices, expressions = find_notices(text.as_py() or b"", automaton)
                licences = {n[2] for n in notices}.union(*(e[1] for e in expressions))
                duties = [DUTIES.get(n[2], UNKNOWN_DUTY) for n in notices] + [e[2] for e in expressions]
                rows.append(
                    (
                        words,
                        [dict(zip(("word", "phrase", "licence"), n)) for n in notices],
                        [dict(zip(("expression", "licences", "duty"), e)) for e in expressions],
                        sorted(licences),
                        max(duties, default=0.0),
                    )
                )
            columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(types), types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=[id_col, *names])

    return docs.select(id_col, text_col).mapInArrow(
        scan,
        f"`{id_col}` {kind}, n_words long, notices array<struct<word: long, phrase: string, licence: string>>, "
        "expressions array<struct<expression: string, licences: array<string>, duty: double>>, licences array<string>, duty double",
    )


def documents_by_licence(spark, folder: str) -> DataFrame:
    """Licences that every document names, and where the four most common notices stand."""
    found = scan_licences(spark.read.parquet(f"{folder}/documents.parquet"))
    common = F.filter("notices", lambda n: n["phrase"].isin(*COMMON_PHRASES))
    first = F.transform(common, lambda n: n["word"])
    named = F.array_sort(F.array_distinct(F.transform(common, lambda n: n["licence"])))
    return found.select(
        "doc_id",
        "n_words",
        F.size(common).cast("long").alias("n_base"),
        F.array_min(first).alias("first_word"),
        F.array_max(first).alias("last_word"),
        F.array_join(named, ",").alias("base_labels"),
        F.array_join("licences", ",").alias("labels"),
        F.col("duty").alias("score"),
    )
