import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidepool.llm import chat_log, huffman, token_files, vector_search

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("limit", [8, 12, 16])
@pytest.mark.parametrize("n_symbols", [1, 2, 3, 200])
def test_huffman_round_trip_within_the_length_limit(limit, n_symbols):
    random_ = np.random.default_rng(n_symbols)
    symbols = np.minimum(random_.geometric(0.2, 5000) - 1, n_symbols - 1)
    counts = np.bincount(symbols, minlength=n_symbols + 3)
    lengths = huffman.code_lengths(counts, limit)
    assert lengths.max() <= limit and ((lengths > 0) == (counts > 0)).all()
    sizes = np.array([1, 127, 128, 129, 615, 4000])
    book = huffman.Codebook(lengths)
    code, offsets, checkpoints = book.encode(symbols, sizes)
    assert (book.decode(code, offsets[:-1], sizes, checkpoints) == symbols).all()


def test_token_files_hold_what_the_tokenizer_says(spark, tmp_path):
    random_ = random.Random(1)
    # Made-up texts of pieces that byte-level tokenizers split in unusual ways.
    pieces = ["the", " ", "  ", "\n", " \n ", "\t", "'s", "12", "é", "—", "字", "　", "<|endoftext|>", "tide pool", "!"]
    texts = [None, "", " ", *("".join(random_.choices(pieces, k=random_.randrange(12))) for _ in range(300)), "the sea " * 30_000]
    rows = list(enumerate(texts))
    random_.shuffle(rows)
    token_files.write_tokens(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), str(tmp_path), TOKENIZER)
    plain = [e.ids + [0] for e in Tokenizer.from_file(TOKENIZER).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert {r.doc_id: r.ids for r in token_files.read_tokens(spark, str(tmp_path)).collect()} == dict(enumerate(plain))
    index = sorted(token_files.token_index(spark, str(tmp_path)).collect())
    assert [r.start for r in index] == [sum(map(len, plain[:i])) for i in range(len(plain))]


def test_chat_events_fold_and_render_reversibly(spark):
    # A made-up conversation whose texts hold the marks of the template.
    tricky = "\\### assistant: </turn>\n \\\\ ok"
    events = [
        (1, 1, 0, "open", "user", None), (1, 1, 1, "delta", None, "### "), (1, 1, 2, "delta", None, tricky),
        (1, 1, 2, "delta", None, tricky),
        (1, 2, 0, "open", "assistant", None), (1, 2, 1, "delta", None, "draft"), (1, 2, 2, "regenerate", None, None),
        (1, 2, 3, "delta", None, tricky), (1, 2, 4, "delta", None, "!"),
        (1, 3, 0, "open", "user", None), (1, 3, 1, "delta", None, "old"), (1, 3, 2, "edit", None, "new"), (1, 3, 3, "noise", None, "x"),
        (1, 4, 0, "open", "assistant", None),
    ]
    log = spark.createDataFrame(events, "conv_id long, message long, seq long, kind string, role string, text string")
    messages = chat_log.fold_events(log)
    assert [r.text for r in messages.orderBy("message").collect()] == ["### " + tricky, tricky + "!", "new", ""]
    import hashlib

    found = chat_log.read_back(chat_log.render_conversations(messages)).first()
    said = f"user\n### {tricky}\nassistant\n{tricky}!\nuser\nnew\nassistant\n\n"
    assert (found.n_turns, found.loss_chars) == (4, len(tricky) + 1)
    assert found.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert found.loss_sha256 == hashlib.sha256(f"{tricky}!".encode()).hexdigest()
    assert chat_log.format_log(log.limit(0)).count() == 0


def test_nearest_vectors_against_brute_force(spark):
    vectors = np.random.default_rng(2).standard_normal((3000, 24)).round(3)
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [None] * 24), (5004, []), (5005, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(table, table.where("vec_id % 50 = 0")).collect()
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    met = 0
    for query in range(0, 3000, 50):
        scores = units @ units[query]
        scores[query] = -2
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r for r, _, _ in own] == [1, 2, 3, 4, 5]
        assert np.allclose([s for _, _, s in own], scores[[v for _, v, _ in own]])
        met += len({v for _, v, _ in own} & set(np.lexsort((np.arange(3000), -scores.round(12)))[:5]))
        if query == 100:
            assert [v for _, v, _ in own] == [101, 102, 103, 104, 105]
    assert met >= 0.9 * 300
