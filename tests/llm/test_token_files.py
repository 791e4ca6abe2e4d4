"""Token files: equal to the tokenizers library, and decodable as a whole or in part."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from gamepulse.llm.token_files import (LEAST_PAIRS, compress, expand, expand_range, read_token_files,
                                       write_token_files)
from gamepulse.session import run_dir
from tests.llm.samples import ODD_TEXTS, documents, near_copies


def test_blocks_decode_exactly():
    rng = np.random.default_rng(3)
    for ids in (rng.integers(0, 50, 30000), np.full(5000, 7), np.tile([1, 2, 1], 3000), np.array([4]), np.empty(0, int)):
        base, rules, lengths, symbols = compress(ids)
        assert np.array_equal(expand(base, rules, symbols), ids)
        for _ in range(20):
            a, b = sorted(rng.integers(0, len(ids) + 1, 2))
            assert np.array_equal(expand_range(base, rules, lengths, symbols, a, b), ids[a:b])
    assert len(compress(np.tile(np.arange(20), 2000))[3]) < 8000


def test_files_hold_the_ids_of_the_library(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        source = file.read()
    library = Tokenizer.from_str(source)
    library.encode_special_tokens = True
    rng = random.Random(8)
    odd = ["".join(rng.choice("aB'sé ́İΣ\x1c\x85 \t\n,.12日<|>") for _ in range(80)) for _ in range(200)]
    docs = documents(spark, ODD_TEXTS + near_copies() + odd + ["<|endoftext|> it's"])
    path = f"{run_dir(spark, 'token_files')}/blocks"
    write_token_files(docs, source, path, end_id=2)
    found = {r.id: r for r in read_token_files(spark, path).collect()}
    start = 0
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        ids = np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 2], dtype="<u4").tobytes()
        row = found.pop(r.doc_id)
        assert (row.start, row.n_tokens, row.ids_crc32, row.ids) == (start, len(ids) // 4, zlib.crc32(ids), ids), r.text
        start += row.n_tokens
    assert not found


def test_empty_table(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        path = f"{run_dir(spark, 'token_files')}/blocks"
        write_token_files(documents(spark, []), file.read(), path, end_id=2)
    assert read_token_files(spark, path).count() == 0


def test_rules_grow_until_no_pair_is_frequent():
    ids = np.tile(np.random.default_rng(5).permutation(4096), 20)
    base, rules, lengths, symbols = compress(ids)
    assert lengths.max() > 64
    assert np.unique(np.stack([symbols[:-1], symbols[1:]]), axis=1, return_counts=True)[1].max(initial=0) < LEAST_PAIRS
    assert (expand(base, rules, symbols) == ids).all()
