"""Replace personal data by keyed surrogates of the same type and format.

A surrogate follows from the secret key and the entity's plain form (letters
and digits without case or punctuation), so every mention of an entity gets the
same one, written the way that mention is written.  Names are found after a title;
the full name and the surname are then replaced wherever else the document has
them.  First names and surnames have surrogates of their own, which keep the
script, and in first names the gender that the title states.  Surrogates are checked over the whole
corpus: where two entities would get the same one, or one would get another
entity's real value, a new one is drawn until all are distinct.
"""

from __future__ import annotations

import hashlib
import hmac
import ipaddress
import secrets
import unicodedata
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.tables import store
from tidepool.session import run_folder

#: Titles before a name, by the gender they state.
FEMININE = "Mrs|Ms|Miss|Mme|Mlle|Frau|Sra|Srta|Госпожа"
MASCULINE = "Mr|Monsieur|Herr|Sr|Don|Господин"
NEUTRAL = "Dr|Prof|Doctor|Professor"
NAME = rf"(?!(?:{NEUTRAL})\b)\p{{Lu}}\p{{L}}+(?: \p{{Lu}}\p{{L}}+)?"

ENTITIES = {
    "email": r"(?<![\w.+-])[\w.+-]++@(?:[\w-]+\.)+[A-Za-z]{2,}",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "secret": r"(?<![0-9A-Za-z])(?=[A-Fa-f]*\d)(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![0-9A-Za-z])",
    "token": r"(?<![0-9A-Za-z])(?:AKIA[0-9A-Z]{16}|gh[opsru]_[0-9A-Za-z]{36})(?![0-9A-Za-z])",
    "ipv6": r"(?<![\w:.])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?=[A-Fa-f:]*\d)(?=[0-9A-Fa-f:]*::)[0-9A-Fa-f:]{3,39}(?<!\w:))(?![\w:])",
    "iban": r"(?<![0-9A-Za-z])[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])",
    "card": r"(?<![\w-])\d{4}(?P<gap>[ -]?)\d{4}(?P=gap)\d{4}(?P=gap)\d{1,7}(?![\w-])",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<![\w+])(?:"
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}"  # 415-555-2671, (415)555-2671
    r"|\+\d{8,15}|\+\d{1,3}(?:[ .-]?\(0\))?(?:[ .-]?\d{1,4}){2,5}[ .-]?\d{2,8}"  # +14155552671, +33 6 12 34 56 78
    r"|0\d(?P<dot>[ .-]?)\d\d(?:(?P=dot)\d\d){3}"  # 06 12 34 56 78
    r")(?!\w)",
    "woman": rf"(?<=\b(?:{FEMININE})\.? (?:(?:{NEUTRAL})\.? )?){NAME}",
    "man": rf"(?<=\b(?:{MASCULINE})\.? (?:(?:{NEUTRAL})\.? )?){NAME}",
    "person": rf"(?<=\b(?:{NEUTRAL})\.? ){NAME}",
}
PEOPLE = ("woman", "man", "person")
_ENTITY = regex.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in ENTITIES.items()))
#: What every entity holds or follows; most texts have none of it.
_HINT = regex.compile(rf"[\d@]|\b(?:{FEMININE}|{MASCULINE}|{NEUTRAL})\b")
#: Words that tell what the digits right behind them are.
_SECRET_AHEAD = regex.compile(r"(?i)(?:token|secret|passw\w*|pwd|key|credentials?|auth\w*|bearer)[\W_]*$")
_PHONE_AHEAD = regex.compile(r"(?i)\b(?:tel\w*|phone|call|fax|mobile|mobil|cell|whatsapp|sms)\W*(?:\w{2,4}\W+)?$")
_VERSION_AHEAD = regex.compile(r"(?i)(?:\bversion|\bver\.?|\bv\.?|\brelease|\bbuild)\W?$")
#: Digits that only a phone number groups like this; others need a plus sign, a code in brackets or a telling word.
_PHONE_GROUPS = regex.compile(r"[2-9]\d\d(?P<gap>[ .-])\d{3}(?P=gap)\d{4}|0\d(?P<dot>[ .-]?)\d\d(?:(?P=dot)\d\d){3}")

_CAPITALIZED = regex.compile(r"\b\p{Lu}\p{L}+\b")
#: Calling codes of one and two digits; all others have three.
_CALLING_CODE = regex.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})")
#: Draws of one length before surrogates of names and addresses grow by a letter.
DRAWS_PER_LENGTH = 4
GROWING = ("email", *PEOPLE, "surname")

#: Vowels and consonants by script; a letter is replaced by one of its own kind.
LETTERS = {
    "LATIN": ("aeiou", "bcdfghjklmnprstvwz"),
    "CYRILLIC": ("аеиоу", "бвгдзклмнпрстфх"),
    "GREEK": ("αειου", "βγδζθκλμνπρστφχ"),
}


def is_card_number(mention: str) -> bool:
    """Whether digits are a payment card's: its first digit names such an industry, its last one checks the others."""
    digits = "".join(c for c in mention if c.isdigit())
    return digits[0] in "23456" and _luhn_sum(digits) == 0


def _iban_remainder(characters: str) -> int:
    """An account number is valid where this is 1."""
    return int("".join(str(int(c, 36)) for c in characters[4:] + characters[:4])) % 97


def _iban_length(mention: str) -> int:
    """Length of the valid account number that ``mention`` begins with, else 0; a word in capitals may follow it."""
    for end in range(len(mention), 14, -1):
        plain = mention[:end].replace(" ", "")
        if not mention[end : end + 1].isalnum() and len(plain) >= 15 and _iban_remainder(plain) == 1:
            return len(mention[:end].rstrip())
    return 0


def _is_ipv6(mention: str) -> bool:
    try:
        return bool(ipaddress.IPv6Address(mention))
    except ValueError:
        return False


def _is_meant(kind: str, text: str, start: int, end: int) -> bool:
    """Whether digits and letters of an entity's form are one, by their check digits or by what stands before them."""
    mention, before = text[start:end], text[max(0, start - 24) : start]
    if kind == "card":
        return is_card_number(mention)
    if kind == "ipv6":
        return _is_ipv6(mention)
    if kind == "ip":
        return not _VERSION_AHEAD.search(before)
    if kind == "secret":
        # Other long hexadecimal numbers are checksums and names of versions.
        return bool(_SECRET_AHEAD.search(before))
    if kind == "phone":
        return mention[0] == "+" or "(" in mention or bool(_PHONE_GROUPS.fullmatch(mention) or _PHONE_AHEAD.search(before))
    return True


def _stated(text: str) -> Iterator[tuple[str, int, int]]:
    """Entities that show by their form or their title."""
    at = 0
    while found := _ENTITY.search(text, at):
        kind, start, at = next(k for k in ENTITIES if found[k] is not None), found.start(), found.end()
        if kind == "iban":
            length = _iban_length(found[0])
            # What only begins like an account number may hold a card or phone number.
            at = start + (length or 4)
            if not length:
                continue
        if _is_meant(kind, text, start, found.end()):
            yield kind, start, at


def _named_again(text: str, people: dict[str, str], start: int, end: int) -> Iterator[tuple[str, int, int]]:
    """Full names and surnames of ``people`` (lower-case name to kind) in a stretch of text."""
    before = None
    for word in _CAPITALIZED.finditer(text, start, end):
        if before and text[before.end() : word.start()] == " " and (kind := people.get(f"{before[0]} {word[0]}".lower())):
            yield kind, before.start(), word.end()
        elif kind := people.get(word[0].lower()):
            yield kind, word.start(), word.end()
        before = word


def mentions(text: str | None) -> Iterator[tuple[str, int, int]]:
    """The entities in a text as (kind, start, end), in order."""
    if not text or not _HINT.search(text):
        return
    stated = list(_stated(text))
    people: dict[str, str] = {}
    for kind, start, end in stated:
        if kind in PEOPLE:
            name = text[start:end].lower()
            people.setdefault(name, kind)
            people.setdefault(name.split(" ")[-1], kind)
    at = 0
    for kind, start, end in stated:
        if people:
            yield from _named_again(text, people, at, start)
        yield kind, start, end
        at = end
    if people:
        yield from _named_again(text, people, at, len(text))


def entities(kind: str, mention: str) -> list[tuple[str, str]]:
    """What a mention is replaced by parts of, as (kind, part): a name has a first name and a surname, or a surname only."""
    if kind not in PEOPLE:
        return [(kind, mention)]
    *first, last = mention.split(" ")
    return [*((kind, name) for name in first), ("surname", last)]


def plain_form(kind: str, mention: str) -> str:
    """What all mentions of one entity have in common."""
    if kind == "ipv6":
        return str(ipaddress.IPv6Address(mention))
    if kind in GROWING or kind == "ip":
        return unicodedata.normalize("NFC", mention).lower()
    characters = "".join(c for c in mention if c.isalnum()).lower()
    if kind == "phone" and mention.startswith("+"):
        code = len(_CALLING_CODE.match(f"+{characters}")[0]) - 1
        return f"+{characters[:code]} {characters[code:]}"
    return characters


def _luhn_sum(digits: str) -> int:
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d // 10 + d % 10 for d in doubled) % 10


def _letter(letter: str, number: int) -> str:
    """A letter of the same script and kind; letters of other scripts move within their block."""
    base = unicodedata.normalize("NFD", letter)[0]
    script = unicodedata.name(base, "").split(" ")[0]
    if script in LETTERS:
        vowels, consonants = LETTERS[script]
        choice = vowels if base in vowels else consonants
        return choice[number % len(choice)]
    block = [chr(c) for c in range(ord(base) & ~63, (ord(base) & ~63) + 64) if chr(c).isalpha() and chr(c).lower() == chr(c)]
    return block[number % len(block)] if block else base


def _inserted(beside: str, numbers: bytes) -> str:
    """More letters for a surrogate that has to grow, of the script of the letter beside them."""
    script = unicodedata.name(unicodedata.normalize("NFD", beside)[0], "").split(" ")[0]
    if script not in LETTERS and beside.isalpha():
        return "".join(_letter(beside, n) for n in numbers)
    kinds = LETTERS.get(script, LETTERS["LATIN"])
    return "".join(kinds[i % 2][n % len(kinds[i % 2])] for i, n in enumerate(numbers))


def surrogate(key: bytes, kind: str, plain: str, attempt: int) -> str:
    """The replacement of an entity's plain form; each attempt gives another one.

    Short names and mail addresses have few others of their length, so after
    some attempts theirs get longer, and distinct ones never run out.
    """
    more = attempt // DRAWS_PER_LENGTH if kind in GROWING else 0
    numbers = b"".join(
        hmac.new(key, f"{kind}|{plain}|{attempt}|{i}".encode(), hashlib.sha256).digest() for i in range((len(plain) + more) // 32 + 1)
    )
    if kind == "ip":
        return ".".join(str(1 + n % 254) for n in numbers[:4])
    if kind == "ipv6":
        # An address of the range for global use.
        return str(ipaddress.IPv6Address(1 << 125 | int.from_bytes(numbers[:16]) >> 3))
    kept_from = plain.rindex(".") if kind == "email" else len(plain)
    kept_to = plain.index(" ") if plain.startswith("+") else plain.startswith("akia") + 3 if kind == "token" else 0
    drawn = [
        c if i < kept_to or i >= kept_from or not c.isalnum()
        else str(n % 10) if c.isdigit()
        else "abcdef"[n % 6] if kind == "secret"
        else _letter(c, n)
        for i, (c, n) in enumerate(zip(plain, numbers, strict=False))
    ]
    if kind in ("woman", "man"):
        # The first name ends as most names of that gender do.
        last = (plain + " ").index(" ") - 1
        script = unicodedata.name(drawn[last], "").split(" ")[0]
        if script in LETTERS:
            drawn[last] = LETTERS[script][0][0] if kind == "woman" else LETTERS[script][1][numbers[last] % len(LETTERS[script][1])]
    if kind == "iban":
        # Of the same country, with the right check digits.
        drawn[:4] = [*plain[:2], "0", "0"]
        drawn[2:4] = f"{98 - _iban_remainder(''.join(drawn)):02}"
    if more:
        first = next(i for i, c in enumerate(plain) if c.isalnum())
        drawn[first] += _inserted(plain[first], numbers[len(plain) : len(plain) + more])
    if kind == "card":
        # Still a card number: of the same industry, with the right check digit.
        drawn[0], drawn[-1] = plain[0], "0"
        drawn[-1] = str(-_luhn_sum("".join(drawn)) % 10)
    return "".join(drawn)


def written_like(mention: str, replacement: str) -> str:
    """Write a plain replacement with the case and punctuation of ``mention``; letters that it has more follow the first."""
    letters = [c for c in replacement if c.isalnum()]
    more = len(letters) - sum(c.isalnum() for c in mention)
    inserted, letters[1 : 1 + more] = "".join(letters[1 : 1 + more]), []
    rest = iter(letters)
    new = [next(rest, "") if c.isalnum() else c for c in mention]
    new = [n.upper() if c.isupper() else n for c, n in zip(mention, new, strict=True)]
    if inserted:
        new[next(i for i, c in enumerate(mention) if c.isalnum())] += inserted.upper() if mention.isupper() else inserted
    return "".join(new)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = {
            (key, part, plain_form(part, words))
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist(), strict=True)
            for kind, start, end in mentions(text)
            for part, words in entities(kind, text[start:end])
        }
        columns = list(zip(*sorted(rows), strict=True)) or [[], [], []]
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.string())],
            names=["key", "kind", "plain"],
        )


def _settle(entities: DataFrame, key: bytes, folder: str) -> DataFrame:
    """Draw surrogates for all entities until they are distinct; returns those that took more than one draw."""

    @F.pandas_udf("string")
    def draw(kind: pd.Series, plain: pd.Series, attempt: pd.Series) -> pd.Series:
        return pd.Series([surrogate(key, *row) for row in zip(kind, plain, attempt, strict=True)], dtype=object)

    state = entities.withColumn("attempt", F.lit(0))
    for step in range(1000):
        drawn = store(state.withColumn("surrogate", draw("kind", "plain", "attempt")), f"{folder}/draw-{step}")
        # Whoever has a surrogate from an earlier draw keeps it.
        owners = drawn.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "plain")).alias("owner"), F.count("*").alias("claims"))
        real = entities.select("kind", F.col("plain").alias("surrogate"), F.lit(True).alias("is_real"))
        contested = owners.join(real, ["kind", "surrogate"], "left").where("claims > 1 or is_real")
        losers = (
            drawn.join(contested, ["kind", "surrogate"]).where("is_real or plain != owner.plain")
            .select("kind", "plain", F.lit(1).alias("again"))
        )
        losers = store(losers, f"{folder}/again-{step}")
        if losers.isEmpty():
            return drawn.where("attempt > 0").select("kind", "plain", "attempt")
        state = drawn.drop("surrogate").join(losers, ["kind", "plain"], "left").select(
            "kind", "plain", (F.col("attempt") + F.coalesce("again", F.lit(0))).cast("int").alias("attempt")
        )
    raise RuntimeError("surrogates stay ambiguous; some kind of entity has too few possible values")


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace the personal data in ``docs`` (``doc_id``, ``text``) by surrogates under ``key``.

    Finds mail and IP addresses, phone, card, bank account and social security
    numbers, access tokens of known forms, hexadecimal secrets behind a telling
    word, and names that a title introduces; other numbers stay.
    Returns ``doc_id``, ``text`` and ``replaced`` (kinds in order of mention).
    Null stays null; texts without personal data are unchanged; repeated rows
    are treated alike.
    """
    folder = run_folder(docs.sparkSession, "surrogates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).withColumn("key", F.xxhash64("text"))
    found = store(texts.select("key", "text").mapInArrow(_find, "key long, kind string, plain string"), f"{folder}/found")
    redrawn = _settle(found.select("kind", "plain").distinct(), key, folder)
    by_text = found.join(redrawn, ["kind", "plain"]).groupBy("key").agg(F.collect_set(F.struct("kind", "plain", "attempt")).alias("redrawn"))
    by_text = store(by_text, f"{folder}/redrawn")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, kinds = [], []
            for text, redrawn in zip(batch.column("text").to_pylist(), batch.column("redrawn").to_pylist(), strict=True):
                attempts = {(r["kind"], r["plain"]): r["attempt"] for r in redrawn or ()}
                parts, at, seen = [], 0, []
                for kind, start, end in mentions(text):
                    new = []
                    for part, words in entities(kind, text[start:end]):
                        plain = plain_form(part, words)
                        drawn = surrogate(key, part, plain, attempts.get((part, plain), 0))
                        new.append(drawn if part in ("ip", "ipv6") else written_like(words, drawn))
                    parts += [text[at:start], " ".join(new)]
                    at = end
                    seen.append(kind)
                texts.append("".join([*parts, text[at:]]) if parts else text)
                kinds.append(seen)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(kinds, pa.list_(pa.string()))],
                names=["doc_id", "text", "replaced"],
            )

    return texts.join(by_text, "key", "left").select("doc_id", "text", "redrawn").mapInArrow(
        run, "doc_id long, text string, replaced array<string>"
    )


def documents_without_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``documents`` table with surrogates, under a key of this run only."""
    return replace_personal_data(spark.read.parquet(f"{base_dir}/documents.parquet"), secrets.token_bytes(32))
