import collections
import random
import re
import textwrap

import pytest

import corpus_pipeline
from tidepool.llm import decontaminate, language_id, license_scan, mixing, near_duplicates, quality, surrogates

# Made-up texts: plain words, odd spacing, one very long text, nothing at all.
RANDOM = random.Random(5)
WORDS = ["tide", "pool", "crab", "wave", "rock", "salt", "foam", "gull", "reef", "kelp"]


def prose(n):
    return " ".join(RANDOM.choice(WORDS) + str(RANDOM.randrange(30)) for _ in range(n))


BASE = prose(120)
ODD_ROWS = [
    (1, BASE), (2, BASE), (3, BASE.replace(" ", "\n ", 3).upper()), (4, BASE + " one more word"), (5, prose(120)),
    (6, None), (7, ""), (8, " \t\n"), (9, "two words"), (10, "TWO  words"), (11, prose(60_000)), (None, BASE), (12, "été à la plage"),
]
OPERATORS = [
    near_duplicates.near_duplicate_components, license_scan.scan_licenses, quality.score_quality,
    lambda docs: surrogates.replace_personal_data(docs, b"key"), language_id.identify_languages,
]


@pytest.mark.parametrize("operator", OPERATORS)
def test_one_row_per_document_whatever_it_holds(documents, operator):
    docs = documents(*ODD_ROWS)
    assert collections.Counter(r.doc_id for r in operator(docs).collect()) == collections.Counter(i for i, _ in ODD_ROWS)
    assert operator(docs.limit(0)).count() == 0


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_near_duplicates_against_all_pairs(documents):
    rows = []
    for group in range(12):
        words = prose(80).split()
        for _ in range(12):
            near = [w if RANDOM.random() > 0.012 else "changed" for w in words]
            rows.append((len(rows), " ".join(near)))
    sets = [shingles(text) for _, text in rows]
    component = list(range(len(rows)))
    for _ in rows:
        for a, left in enumerate(sets):
            for b, right in enumerate(sets[:a]):
                if 100 * len(left & right) >= 85 * len(left | right):
                    component[a] = component[b] = min(component[a], component[b])
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_components(documents(*rows)).collect()}
    assert [found[i].component_id for i in range(len(rows))] == component
    assert [found[i].n_shingles for i in range(len(rows))] == [len(s) for s in sets]


def test_near_duplicates_of_odd_rows(documents):
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_components(documents(*ODD_ROWS)).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 6, 7: 7, 8: 8, 9: 9, 10: 9, 11: 11, None: None, 12: 12}


def test_pipeline_drops_copies_from_four_fifths_on(spark, documents):
    words = [f"word{i}" for i in range(104)]
    near = [w if i not in (30, 60) else "changed" for i, w in enumerate(words)]
    left, right = shingles(" ".join(words)), shingles(" ".join(near))
    assert 0.81 < len(left & right) / len(left | right) < 0.83
    docs = documents((1, " ".join(words)), (2, " ".join(near)), (3, prose(100)))
    assert sorted(r.doc_id for r in corpus_pipeline.deduplicate(spark, docs, "").collect()) == [1, 3]


def test_decontamination_finds_windows_short_items_and_places(spark, documents):
    item = "Alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    docs = documents(
        (1, f"before {item.upper()}; after"), (2, "beta, gamma delta epsilon zeta eta theta iota kappa lambda"),
        (3, "alpha beta gamma"), (4, "so Short-Item here short item"), (5, None), (6, item[:40]), (7, f"{item} {item}"),
    )
    benchmark = spark.createDataFrame([(1, item), (2, "short item"), (3, None), (4, "..."), (5, item)], "item_id long, text string")
    found = {r.doc_id: r for r in decontaminate.contamination_report(docs, benchmark).collect()}
    assert {i: (r.n_words, r.n_hit, r.n_items) for i, r in found.items()} == {
        1: (14, 12, 2), 2: (10, 10, 2), 3: (3, 0, 0), 4: (6, 4, 1), 5: (0, 0, 0), 6: (7, 0, 0), 7: (24, 24, 2),
    }
    assert [tuple(m) for m in found[1].matches if m.item_id == "1"] == [("1", 1, 0, 12)]
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).collect()) == [3, 5, 6]
    assert decontaminate.contamination_report(docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_benchmark_in_several_blocks_gives_the_same(spark, documents, monkeypatch):
    docs = documents(*((i, f"{prose(5)} {BASE[i * 20 : i * 20 + 200]}") for i in range(20)))
    benchmark = spark.createDataFrame([(i, BASE[i * 40 : i * 40 + 120]) for i in range(12)], "item_id long, text string")
    columns = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256"]
    once = decontaminate.contamination_report(docs, benchmark).select(columns).collect()
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 500)
    assert sorted(decontaminate.contamination_report(docs, benchmark).select(columns).collect()) == sorted(once)


def test_languages_and_rejection(spark):
    # Made-up sentences in two languages.
    rows = [(i, f"the water and the {w} of this shore {i}", "en") for i, w in enumerate(WORDS * 4)]
    rows += [(100 + i, f"das Wasser und die {w} an der Küste für uns {i}", "de") for i, w in enumerate(WORDS * 4)]
    model = language_id.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(1, "and the shore"), (2, "und der Küste"), (3, "水は青い空の下"), (4, "12 !!"), (5, None)]
    found = {r.doc_id: r for r in language_id.predict_languages(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert [found[i].lang_pred for i in (1, 2, 4, 5)] == ["en", "de", "und", "und"]
    assert found[3].lang_pred in ("en", "de")
    assert [found[i].rejected for i in range(1, 6)] == [False, False, True, True, True]


def test_texts_of_a_left_out_language_are_rejected(spark):
    # Made-up sentences from common words of each language.
    words = {
        "en": "the of and to in that was for with his they this have from one had word but what some we can out other were all there when your how".split(),
        "de": "der die und das nicht von sie ist des sich mit dem dass er es ein ich auf eine auch als an nach wie für man aber aus durch wenn".split(),
        "fi": "ja on ei että hän oli se mutta ovat kuin niin myös joka sitten vain tämä kaikki minä hänen olla mitä nyt kun sen siitä jos vielä".split(),
    }
    draw = random.Random(3)
    text = lambda lang, n: " ".join(draw.choice(words[lang]) for _ in range(n))
    known = [(text(lang, draw.choice([4, 20, 90])), lang) for lang in ("en", "de") for _ in range(150)]
    model = language_id.fit_languages(spark.createDataFrame(known, "text string, lang string"))
    asked = [(i, text("fi", 80)) for i in range(40)] + [(100 + i, text(("en", "de")[i % 2], (4, 80)[i // 20])) for i in range(40)]
    found = language_id.predict_languages(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()
    assert [r.doc_id for r in found if r.rejected] == list(range(40))


def test_rows_are_removed_by_what_they_hold_not_by_id(spark, documents, monkeypatch):
    quote, clean = prose(40), [prose(40) for _ in range(3)]
    docs = documents((None, quote), (None, clean[0]), (7, quote), (7, clean[1]), (8, clean[2]))
    benchmark = spark.createDataFrame([(1, quote), (2, prose(40))], "item_id long, text string")
    for block_bytes in (decontaminate.BLOCK_BYTES, 200):
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
        kept = decontaminate.drop_contaminated(docs, benchmark)
        assert kept.schema.names == docs.schema.names and sorted(r.text for r in kept.collect()) == sorted(clean)
        report = decontaminate.contamination_report(docs, benchmark).collect()
        assert sorted((str(r.doc_id), r.contaminated) for r in report) == [
            ("7", False), ("7", True), ("8", False), ("None", False), ("None", True)
        ]
    assert sorted(r.text for r in near_duplicates.drop_near_duplicates(docs).collect()) == sorted([quote, *clean])
    mixed = documents((None, "12 !!"), (7, "345"), (7, clean[1]), *((i, prose(40)) for i in range(10, 40)))
    texts = [r.text for r in language_id.keep_identified(mixed).collect()]
    assert clean[1] in texts and len(texts) == 31


def test_licence_rules_take_the_longest_sequence_first(documents):
    bsd = [license_scan.SENTENCES[s][0] for s in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement")]
    docs = documents(
        (1, ". ".join(bsd)), (2, ". ".join(bsd[:3])), (3, "Some text.\nReleased under the MIT License."), (4, "A licence to fish."),
        (5, "Licensed under the Apache License,\nVersion 2.0. All rights reserved!"), (6, ". ".join(reversed(bsd))),
    )
    found = {r.doc_id: r.licenses for r in license_scan.scan_licenses(docs).collect()}
    assert found == {1: ["BSD-3-Clause"], 2: ["BSD-2-Clause"], 3: ["MIT"], 4: [], 5: ["Apache-2.0", "all rights reserved"], 6: []}


GNU = """This program is free software{} you can redistribute it and/or modify it under the terms of the GNU {}
Public License as published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version."""
HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software""",
    "GPL-3.0-or-later": GNU.format(":", "General", ",", "3"),
    "GPL-2.0-or-later": GNU.format(";", "General", ";", "2"),
    "LGPL-2.1-or-later": GNU.format(";", "Lesser General", ";", "2.1"),
    "AGPL-3.0-or-later": GNU.format(":", "Affero General", ",", "3"),
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this file""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "MIT": "This project is licensed under the MIT License - see the LICENSE file for details.",
}


def test_standard_licence_headers_however_they_are_wrapped(documents):
    rows = []
    for name, header in HEADERS.items():
        for width in (None, 40, 64):
            parts = header.split("\n\n")
            lines = "\n\n".join(parts if width is None else [textwrap.fill(part, width) for part in parts]).split("\n")
            rows += [(name, "\n".join(mark + line for line in lines)) for mark in ("", " * ", "# ", "// ")]
            rows.append((name, "/*\n" + "\n".join(f" * {line}" for line in lines) + "\n */\nint main() {}"))
    found = {r.doc_id: r.licenses for r in license_scan.scan_licenses(documents(*((i, text) for i, (_, text) in enumerate(rows)))).collect()}
    assert [(rows[i], found[i]) for i in range(len(rows)) if found[i] != [rows[i][0]]] == []


def test_declared_licences(documents):
    docs = documents((1, "// SPDX-License-Identifier: (GPL-2.0+ WITH Linux-syscall-note OR MIT)\nint x;"), (2, "/* SPDX-License-Identifier: GPL-2.0 */"))
    found = {r.doc_id: r.licenses for r in license_scan.scan_licenses(docs).collect()}
    assert found == {1: ["GPL-2.0-or-later", "MIT"], 2: ["GPL-2.0-only"]}


def test_surrogates_are_consistent_distinct_and_formatted(documents):
    # Made-up personal data.
    docs = documents(
        (1, "Frau Anna Schmidt (anna@example.org), card 4111-1111-1111-1111"), (2, "Frau Anna Schmidt; ANNA@example.org; 4111 1111 1111 1111"),
        *((i, f"from 10.0.{i // 250}.{i % 250}") for i in range(3, 600)),
    )
    found = {r.doc_id: r for r in surrogates.replace_personal_data(docs, b"key").collect()}
    one, two = found[1].text, found[2].text
    name, mail, card = re.match(r"Frau (\w+ \w+) \((\S+@\S+)\), card ([\d-]{19})$", one).groups()
    assert two.lower() == f"Frau {name}; {mail}; {card.replace('-', ' ')}".lower()
    assert name.split()[0][-1] == "a" and "Anna" not in one + two and mail != "anna@example.org"
    assert surrogates._luhn_sum(card.replace("-", "")) == 0
    addresses = {found[i].text for i in range(3, 600)}
    assert len(addresses) == 597 and not any(t.startswith("from 10.0.") for t in addresses)


def test_only_valid_card_numbers_are_replaced(documents):
    # Made-up numbers: a card's, one with a wrong check digit, one that no card starts with.
    docs = documents((1, "paid by 4111 1111 1111 1111"), (2, "order 4111 1111 1111 1112"), (3, "part 9111111111111110"))
    found = {r.doc_id: r for r in surrogates.replace_personal_data(docs, b"key").collect()}
    assert surrogates._luhn_sum("9111111111111110") == 0
    assert found[1].replaced == ["card"] and found[1].text != "paid by 4111 1111 1111 1111"
    assert surrogates.is_card_number(found[1].text.removeprefix("paid by "))
    assert [found[2].text, found[3].text] == ["order 4111 1111 1111 1112", "part 9111111111111110"]


def test_contested_surrogates_are_drawn_again(documents):
    docs = documents(*((i, f"Herr {a}{b}") for i, (a, b) in enumerate((a, b) for a in "BCDFG" for b in "aeiou")))
    found = [r.text for r in surrogates.replace_personal_data(docs, b"key").collect()]
    assert len(set(found)) == 25


def test_people_keep_one_surrogate_for_each_part_of_their_name(documents):
    # Made-up people.
    docs = documents(
        (1, "Frau Anna Schmidt came. Anna Schmidt said that SCHMIDT is a name; Anna left."), (2, "Mr John Smith met Mr Smith"), (3, "Anna Schmidt"),
    )
    found = {r.doc_id: r for r in surrogates.replace_personal_data(docs, b"key").collect()}
    first, last, again, upper = re.match(r"Frau (\w+) (\w+) came. (\w+ \w+) said that (\w+) is a name; Anna left.$", found[1].text).groups()
    assert again == f"{first} {last}" and upper == last.upper() and "Schmidt" not in found[1].text
    assert found[1].replaced == ["woman"] * 3
    first, last, again = re.match(r"Mr (\w+) (\w+) met Mr (\w+)$", found[2].text).groups()
    assert last == again != "Smith" and found[3].text == "Anna Schmidt"


def test_written_forms_of_phones_addresses_and_accounts(documents):
    # Made-up numbers and addresses.
    forms = {
        "phone": ["+14155552671", "+1 415 555 2671", "(415)555-2671", "(415) 555-2671", "06 12 34 56 78", "+33 6 12 34 56 78", "+44 20 7946 0958", "415-555-2671"],
        "ipv6": ["2001:db8::8a2e:370:7334", "2001:0db8:85a3:0000:0000:8a2e:0370:7334", "fe80::1"],
        "iban": ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"],
    }
    rows = [(kind, form) for kind, written in forms.items() for form in written]
    plain = ["at 12:30:45", "std::vector", "GB82 WEST 1234 5698 7654 33", "2024-01-02", "1234567"]
    texts = [f"See {form}, please." for _, form in rows] + plain
    found = {r.doc_id: r for r in surrogates.replace_personal_data(documents(*enumerate(texts)), b"key").collect()}
    for i, (kind, form) in enumerate(rows):
        assert found[i].replaced == [kind] and form not in found[i].text and re.match(r"See .+, please\.$", found[i].text), form
    digits = [re.sub(r"\D", "", found[i].text) for i in (0, 1)]
    assert digits[0] == digits[1]
    account = found[len(rows) - 2].text[4:-9]
    assert account.startswith("DE") and surrogates._iban_remainder(account.replace(" ", "")) == 1
    assert [found[len(rows) + i].text for i in range(len(plain))] == plain


def test_short_names_never_run_out_of_surrogates(documents):
    names = [a + b for a in "BCDFGHJKLM" for b in "aiu"]
    docs = documents(*((i, f"Ms {name} Berg") for i, name in enumerate(names)), *((100 + i, f"Ms {name}") for i, name in enumerate(names)))
    found = [r.text for r in surrogates.replace_personal_data(docs, b"key").collect()]
    assert len(set(found)) == 60
    assert all(re.match(r"Ms [A-Z][a-z]*a \w+$", t) for t in found if t.count(" ") == 2)


def test_mix_keeps_even_sources_whole_and_budgets_uneven_ones(documents):
    even = mixing.mix_sources(documents(*((i, prose(20)) for i in range(200)))).select("doc.doc_id").collect()
    assert sorted(r.doc_id for r in even) == list(range(200))
    # Odd ids are one source, even ids the other, with three times the documents.
    ids = [i for i in range(800) if i % 2 == 0 or i % 6 == 1]
    mixed = mixing.mix_sources(documents(*((i, prose(20)) for i in ids)), block_tokens=500).collect()
    drawn = collections.Counter(r.source for r in mixed)
    have = collections.Counter(f"src{i % 2}" for i in ids)
    assert drawn["src1"] / have["src1"] == pytest.approx(mixing.MAX_REPEATS, abs=0.02)
    assert sum(drawn.values()) == pytest.approx(len(ids), abs=2)
    per_pass = collections.Counter((r.doc.doc_id, r.epoch) for r in mixed)
    assert max(per_pass.values()) == 1


def test_mixed_blocks_are_numbered_through_each_pass(documents):
    docs = documents(*((None if i % 3 else i, prose(20)) for i in range(900)))
    mixed = mixing.mix_sources(docs, block_tokens=200).collect()
    assert len(mixed) == pytest.approx(900, abs=2)
    for source in ("src0", "src1"):
        places = {r.place for r in mixed if r.source == source and r.epoch == 0}
        assert places == set(range(1, max(places) + 1)) and len(places) > 10


def test_mix_reaches_a_wanted_entropy(spark):
    import math

    shares = [0.7, 0.2, 0.1]
    exponent = mixing.mixing_exponent(spark.createDataFrame([(s,) for s in shares], "share double"), entropy=1.0)
    powers = [s**exponent for s in shares]
    assert -sum(p / sum(powers) * math.log(p / sum(powers)) for p in powers) == pytest.approx(1.0, abs=1e-4)


def test_quality_tells_prose_from_junk(documents):
    # Made-up junk: marks behind every word, shouting, one word over and over.
    good = [(i, ". ".join(prose(9) for _ in range(6)) + ".") for i in range(150)]
    junk = [(1000 + i, t) for i, t in enumerate(
        [prose(50).replace(" ", "$$$ ") for _ in range(10)] + [prose(50).upper().replace(" ", "!! ") for _ in range(10)] + [f"{w} " * 60 for w in WORDS]
    )]
    found = {r.doc_id: r.good for r in quality.score_quality(documents(*good, *junk, (5000, None))).collect()}
    assert sum(found[i] for i, _ in good) >= 148 and sum(found[i] for i, _ in junk) <= 1 and not found[5000]
