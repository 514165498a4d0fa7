"""All credentials in these tests are made up."""

import base64
import random
import re

from tidepool.llm.secret_scan import AROUND, scan_secrets

CODE = "def connect(settings):\n    client = build_client(settings.host, settings.port)\n    return client.open_session()\n"


def random_string(seed, size=30):
    return base64.b64encode(random.Random(seed).randbytes(size)).decode()


def found(docs):
    """Kinds and strings of the secrets by document."""
    texts = dict(docs.select("doc_id", "text").collect())
    return {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.secrets] for r in scan_secrets(docs).collect()}


def test_known_forms_are_found_as_by_plain_search(documents):
    rng = random.Random(5)
    pieces = ["password", "PassWd", "api_key", "APIKEY", "token", '"', "'", " ", " = ", ": ", "=", "AKIA", "ABCDEFGH12345678", "0a1b2c3d", "deadbeef", "é", "\n", "Z9.x-", "secret"]
    texts = ["".join(rng.choices(pieces, k=60)) for _ in range(200)]
    docs = documents(*enumerate(texts))
    keyword = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in word) for word in ("password", "passwd", "secret", "token", "api_?key"))
    for row in scan_secrets(docs).collect():
        text, wanted = texts[row.doc_id], []
        for m in re.finditer(rf"""({keyword})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", text):
            wanted += [(m.start(), 0, m.end())] if len(m[2]) >= 12 else []
        wanted += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        wanted += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        kinds = ["assign", "access", "hex"]
        assert [(s.start, kinds.index(s.kind), s.end) for s in row.secrets if s.kind != "novel"] == sorted(wanted)


def test_random_strings_are_novel_and_names_are_not(documents):
    keys = [random_string(i) for i in range(20)]
    secret = [(i, f"{CODE}headers['Authorization'] = 'Bearer {key}'\n{CODE}") for i, key in enumerate(keys)]
    names = ["settings.client_session_host", "/etc/service/private/connection.settings", "build_client_session", "open_session_settings.port", "internationalisation"]
    plain = [(100 + i, f"{CODE}the signing key is read from {name} here\n{CODE}") for i, name in enumerate(names)]
    spans = found(documents(*secret, *plain))
    assert all(spans[i] == [("novel", key)] for i, key in enumerate(keys))
    assert all(spans[100 + i] == [] for i in range(len(names)))


def test_a_repeated_secret_does_not_explain_itself(documents):
    key = random_string(7)
    text = f"private key {key} and again the private key {key}"
    copies = [(i, text) for i in range(50)]
    assert all(spans == [("novel", key)] * 2 for spans in found(documents(*copies)).values())


def test_random_strings_without_a_telling_word_stay(documents):
    assert found(documents((1, f"an image: {random_string(8)}"))) == {1: []}


def test_odd_texts(documents):
    long = random_string(9, 300_000)
    rows = found(documents((1, None), (2, ""), (None, "token = abcdefghijkl"), (4, f"é signature {long}"), (5, "x" * (3 * AROUND))))
    assert rows == {1: [], 2: [], None: [("assign", "token = abcdefghijkl")], 4: [("novel", long)], 5: []}
    assert scan_secrets(documents()).count() == 0
