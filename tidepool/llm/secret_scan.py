"""Secrets in texts: known forms, and strings too novel to be code or prose.

Known forms are found by pattern.  Any other long string behind a telling word
is a candidate.  Its novelty is the number of bytes it adds to the zstandard
compression of the text around it, primed with a dictionary of the words that
usually stand near candidates; random strings add nearly a byte a character,
names and paths much less.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kind, pattern, group that holds the secret, and the least length of that group.
KNOWN_FORMS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    # A whole run is at least as long as asked, or no part of it is.
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
)
KINDS = (*(kind for kind, *_ in KNOWN_FORMS), "novel")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=~-]{16,}")
TELLING = re.compile(
    r"passw|passphrase|pwd|secret|token|credential|authorization|bearer|cookie|signature|(?:api|access|private|signing|encryption|account|shared)[ _-]?key",
    re.I | re.A,
)
#: Characters before a candidate in which a telling word counts.
REACH = 40
#: Characters on each side of a candidate that count as the code around it.
AROUND = 256
#: Words in the dictionary: the most frequent ones near candidates.
DICTIONARY_WORDS = 4096
WORD = re.compile(r"[A-Z]?[a-z]{3,24}|[A-Z]{4,24}")
#: Bytes added per character from which a string counts as incompressible.
NOVELTY = 0.9
#: Long strings are measured in pieces of so many characters, since a code of their own would shorten them.
PIECE = 64
LEVEL = 3


def known_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every string of a known form."""
    return [
        (found.start(), kind, found.end())
        for kind, pattern, group, least in KNOWN_FORMS
        for found in pattern.finditer(text)
        if len(found[group]) >= least
    ]


def candidates(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of long strings behind a telling word."""
    for found in CANDIDATE.finditer(text):
        start = found.start()
        if TELLING.search(text, max(0, start - REACH), start):
            yield start, found.end()


def _words_near_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the words of the text between candidates, near them."""
    for batch in batches:
        counts: Counter[str] = Counter()
        for text in batch.column("text"):
            text, last = text.as_py() or "", 0
            for start, end in candidates(text):
                counts.update(WORD.findall(text, max(last, start - AROUND), start))
                last = end
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"]
        )


class Novelty:
    """Measures the bytes that a string adds to the compression of its surroundings."""

    def __init__(self, dictionary: bytes) -> None:
        primed = None
        if dictionary:
            primed = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            primed.precompute_compress(level=LEVEL)
        self.compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=primed, write_content_size=False)

    def __call__(self, text: str, start: int, end: int) -> float:
        """Added bytes per character; other mentions of the string do not explain it."""
        string = text[start:end]
        before = text[max(0, start - AROUND) : start].replace(string, "").encode()
        after = text[end : end + AROUND].replace(string, "").encode()
        without = len(self.compressor.compress(before + after))
        pieces = (string[i : i + PIECE].encode() for i in range(0, len(string), PIECE))
        return sum(len(self.compressor.compress(before + piece + after)) - without for piece in pieces) / len(string)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of (kind, start, end), for every row of ``docs`` (``doc_id``, ``text``).

    Positions count characters of the whole text, the end exclusive; spans are
    sorted by start, then by kind in the order of ``KINDS``.  Spans of known
    forms are all kept, also where two kinds overlap; a ``novel`` string never
    overlaps them.  A null or empty text has none.  Copies of a document, and
    rows without an id, are scanned like others.
    """
    words = (
        docs.select("text").mapInArrow(_words_near_candidates, "word string, n long")
        .groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(DICTIONARY_WORDS)
    )
    # zstandard reaches the end of a dictionary most cheaply: the most frequent words come last.
    dictionary = " ".join(reversed([row.word for row in words.collect()])).encode()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = Novelty(dictionary)
        span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                spans = sorted(known_spans(text), key=lambda s: (s[0], KINDS.index(s[1])))
                found.append([{"kind": k, "start": s, "end": e} for s, k, e in _with_novel(text, spans, novelty)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, span)], names=["doc_id", "secrets"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {id_type}, secrets array<struct<kind: string, start: long, end: long>>")


def _with_novel(text: str, known: list[tuple[int, str, int]], novelty: Novelty) -> list[tuple[int, str, int]]:
    """Add incompressible candidates that overlap no span of ``known``, which is sorted."""
    spans, place, covered = [], 0, 0
    for start, end in candidates(text):
        while place < len(known) and known[place][0] < end:
            covered = max(covered, known[place][2])
            spans.append(known[place])
            place += 1
        if covered <= start and novelty(text, start, end) >= NOVELTY:
            spans.append((start, "novel", end))
    return spans + known[place:]


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every text of the ``documents`` table: counts by kind, all spans, and a digest of those of known forms."""
    found = scan_secrets(spark.read.parquet(f"{base_dir}/documents.parquet"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s.kind != "novel")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"), count("novel"),
    )
