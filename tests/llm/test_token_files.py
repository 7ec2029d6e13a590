"""Token files: exact round trips, and the grammar on built sequences."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillflow.llm.grammar import pair_up
from tillflow.llm.token_ids import read_token_ids, write_token_ids


def test_grammar_gives_back_any_part():
    draw = np.random.default_rng(4)
    phrase = draw.integers(0, 50, 40)
    parts = [np.tile(phrase, 30), np.full(1001, 7), draw.integers(0, 50, 3000), np.array([], int), np.tile([3, 3, 4], 200), np.array([9])]
    ids, ends = np.concatenate(parts), np.cumsum([len(p) for p in parts])
    grammar = pair_up(ids, ends, first=50, least=4)
    assert len(grammar.symbols) < len(ids) / 2 and len(grammar.rules)
    assert (grammar.expand(grammar.symbols) == ids).all()
    assert (grammar.sizes(np.arange(50, 50 + len(grammar.rules))) == [len(grammar.expand(np.array([50 + i]))) for i in range(len(grammar.rules))]).all()
    for number, part in enumerate(parts):
        assert (grammar.document(number) == part).all()
        for start, stop in ((0, 1), (5, 17), (len(part) - 1, len(part) + 5)):
            assert (grammar.document(number, max(start, 0), stop) == part[max(start, 0) : stop]).all()


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names the folder of the vocabulary files")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_files_hold_the_tokenizers_ids(spark, scratch, tokenizer_file):
    draw = random.Random(2)
    pieces = ["Dog's", "dogs'", "it's.", "WORD,", "été", "H̱x", "ΣΑΣ", "a.b!?", "1,234.", "  ", "\t", "\n", " ", "İ", "日本語。", "x\r\ny", "''", "re-do;", "<tag>", "ß"]
    texts = [" ".join(draw.choices(pieces, k=draw.randint(0, 60))) for _ in range(200)] + ["", None, "A" * 100_000, "same text again " * 3000]
    rows = [(None if i == 3 else i * 3, t, "x") for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    write_token_ids(frame, f"{scratch}/ids", tokenizer_file, end_id=1, shard_ids=4000)

    found = {r["doc_id"]: (r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in read_token_ids(spark, f"{scratch}/ids").collect()}
    encoded = Tokenizer.from_file(tokenizer_file).encode_batch([t or "" for t in texts], add_special_tokens=False)
    start, want = 0, {}
    for (doc_id, *_), ids in sorted(zip(rows, (e.ids + [1] for e in encoded)), key=lambda x: (x[0][0] is not None, x[0][0] or 0)):
        want[doc_id] = (start, ids)
        start += len(ids)
    assert found == want
    some = read_token_ids(spark, f"{scratch}/ids", [0, 6, 8]).collect()
    assert {r["doc_id"]: (r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in some} == {k: want[k] for k in (0, 6)}


def test_no_documents(spark, scratch, tokenizer_file):
    write_token_ids(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/ids", tokenizer_file, end_id=1)
    assert read_token_ids(spark, f"{scratch}/ids").collect() == []
