"""The byte-level BPE against the tiktoken library."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from gamepulse.llm.byte_bpe import SPLIT, ByteBpe, encode_documents, parse_ranks
from tests.llm.samples import ODD_TEXTS, documents, near_copies


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return parse_ranks(file.read())


def mixed_texts():
    rng = random.Random(5)
    letters = "aabcdeehilnorstuüéñß  \n\t'’.,1234🙂日本"
    return ["".join(rng.choice(letters) for _ in range(rng.randrange(200))) for _ in range(300)]


def test_equals_tiktoken(ranks):
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    bpe, texts = ByteBpe(ranks), [t or "" for t in ODD_TEXTS] + near_copies() + mixed_texts()
    for text, ids in zip(texts, bpe.encode_batch(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bpe.decode(ids) == text.encode()


def test_documents_round_trip(spark, ranks):
    docs = documents(spark, ODD_TEXTS + mixed_texts())
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = encode_documents(docs, ranks).collect()
    assert {r.id for r in rows} == set(texts)
    for r in rows:
        assert r.decoded_sha256 == hashlib.sha256(texts[r.id].encode()).hexdigest()
        assert r.n_tokens * 4 == len(r.ids) and r.ids_sha256 == hashlib.sha256(r.ids).hexdigest()
    assert encode_documents(documents(spark, []), ranks).count() == 0
