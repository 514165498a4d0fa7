"""One unusual document must not stop a job."""

import json

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from tidepool.llm.license_scan import scan_licenses
from tidepool.llm.surrogates import _ENTITY
from tidepool.llm.tokenizing import WordTokenizer
from tidepool.llm.words import text_chunks


def test_a_long_waiver_is_recognised(documents):
    # The people and the work are made up.
    people, work = "Jane Doe and " * 30, "a very long title of a work " * 200
    texts = [f"To the extent possible under law, {people}have waived all copyright and related or neighboring rights to {work}", "neither the name of " + "permission " * 50_000]
    assert {r.doc_id: r.licenses for r in scan_licenses(documents(*enumerate(texts))).collect()} == {0: ["CC0-1.0"], 1: []}


def test_text_without_spaces_is_searched_for_personal_data_in_linear_time():
    assert [m[0] for m in _ENTITY.finditer("a1B2" * 250_000 + " jane@example.com")] == ["jane@example.com"]


def test_remembered_words_are_bounded_by_their_ids():
    alphabet = {c: i for i, c in enumerate(sorted(pre_tokenizers.ByteLevel.alphabet()))}
    definition = Tokenizer(models.BPE(vocab=alphabet, merges=[]))
    definition.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    words = WordTokenizer(json.dumps(json.loads(definition.to_str())), max_ids=50_000)
    texts = [f"{i:05d}" + "漢字" * 1000 for i in range(300)]
    found = []
    for _, _, data, offsets in text_chunks(pa.array(texts), 20_000):
        ids, sizes = words.encode(data, offsets)
        found += np.split(ids, np.cumsum(sizes)[:-1])
        assert words.filled < 100_000
    assert [f.tolist() for f in found] == [definition.encode(t).ids for t in texts]
