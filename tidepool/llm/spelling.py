"""Spelling variants: words one edit apart, grouped under their most frequent form.

One inserted, deleted or replaced letter changes at most two elements of a
word's multiset of letters: read as binary vectors, the multisets of two such
words have a Hamming distance of at most two.  The letters are dealt to a few
partitions; the words then agree in all partitions but two (one for an
insertion).  Every choice of the partitions left out gives a signature, and
words that share one are compared.  Since one edit also leaves the first or
the second half of a word as it was, a signature holds that half too.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.tables import store
from tidepool.session import run_folder

LETTERS = r"[A-Za-zÀ-ÿ]+"
PARTITIONS = 4
MIN_LENGTH, MIN_COUNT = 5, 3


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word``, one row per run of letters in ``text``, A-Z in lower case; null texts have none."""
    # lower() would fold letters outside A-Z too, which texts of ASCII bytes do not have.
    word = F.when(F.octet_length("word") == F.length("word"), F.lower("word")).otherwise(
        F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    )
    return docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word")).select("doc_id", word.alias("word"))


def _signatures(word: Column, parts: list[Column]) -> Column:
    """Hashes, one of which any two words one edit apart share."""

    def halves(length: Column) -> list[Column]:
        half = F.floor(length / 2).cast("int")
        return [F.substring(word, F.lit(1), half), F.substring(word, F.length(word) - half + 1, half)]

    def sign(edit: str, length: Column, dropped: int) -> list[Column]:
        return [
            F.xxhash64(F.lit(f"{edit}{side}{left_out}"), length, half, *(p for i, p in enumerate(parts) if i not in left_out))
            for left_out in combinations(range(PARTITIONS), dropped)
            for side, half in enumerate(halves(length))
        ]

    length = F.length(word)
    # A letter replaced; a letter more in the other word; a letter more in this one.
    return F.array(*sign("replace", length, 2), *sign("insert", length, 1), *sign("insert", length - 1, 1))


def near_pairs(words: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``), a before b, of the distinct ``word`` values that differ by one letter inserted, deleted or replaced."""
    letters = F.array_sort(F.split("word", ""))

    def part(i: int) -> Column:
        return F.xxhash64(F.filter(letters, lambda letter: F.ascii(letter) % PARTITIONS == i)).alias(f"part{i}")

    parts = [part(i) for i in range(PARTITIONS)]
    signed = words.select("word", *parts).select(
        "word", F.explode(_signatures(F.col("word"), [F.col(f"part{i}") for i in range(PARTITIONS)])).alias("signature")
    )
    a, b = signed.withColumnRenamed("word", "a"), signed.withColumnRenamed("word", "b")
    # Exploded signatures are many times the size that the words suggest: never broadcast them.
    return a.join(b.hint("merge"), "signature").where((F.col("a") < F.col("b")) & (F.levenshtein("a", "b", 1) == 1)).select("a", "b").distinct()


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Group the words of ``words`` (``word``, one row per occurrence) by spelling.

    Returns one row per word of at least ``min_length`` letters and
    ``min_count`` occurrences: ``n`` occurrences, ``n_near`` words one edit
    away, ``form`` (the most frequent of them, the first in code-point order
    among equals, if at least twice as frequent as the word, else null) with
    ``form_n``, and ``root``, the end of the chain of forms, or the word
    itself.  Null words are left out; an empty table gives no rows.
    """
    folder = run_folder(words.sparkSession, "spelling")
    counted = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    counted = store(counted, f"{folder}/counted")
    pairs = near_pairs(counted)
    both = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"))
    near = both.select(F.col("p.a").alias("word"), F.col("p.b").alias("near")).join(
        counted.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near"
    )
    # The smallest (-n, word) is the most frequent near word.
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    takes = -F.col("best.rank") >= 2 * F.col("n")
    linked = counted.join(best, "word", "left").select(
        "word", F.when(takes, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(takes, -F.col("best.rank")).alias("form_n"),
    )
    linked = store(linked, f"{folder}/linked")
    return linked.join(_roots(linked, folder), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(linked: DataFrame, folder: str) -> DataFrame:
    """``word`` and ``root`` of every word with a form.

    Each round doubles the steps that a word has gone up its chain.  Counts at
    least double from a word to its form, so chains are short and end.
    """
    steps = linked.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for level in range(64):
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        steps = store(steps, f"{folder}/steps{level}")
        if steps.where("moved").isEmpty():
            break
        steps = steps.drop("moved")
    return steps.select("word", "root")
