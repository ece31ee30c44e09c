import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from rxlake.llm.text_arrays import text_blocks
from rxlake.llm.tokens import BYTE_BPE, block_token_ids, token_ids, tokenizer_file

ODD = [
    "", None, " ", "\n\n", "a", " a", "a ", "a  ", "  a\n\n b\t\tc  ", "x  y", "x \n y", "　 z", "a  b",
    "<|endoftext|> x", "don't I'LL we've 's", "漢字 かな" * 20, "1234 ½ Ⅷ 5", "x" + " " * 3000, " " * 3000 + "y", "é\x00 \x1c y",
    "👩‍👩‍👧 ﻿ a​ b", "word\r\nnext\r\n", "''' 'tis ''s", " " * 100,
]


def test_ids_equal_those_of_the_tokenizers_library(sf0001):
    path = tokenizer_file(BYTE_BPE)
    peer = Tokenizer.from_file(os.path.join(os.path.dirname(path), "byte_bpe_50k.json"))
    peer.encode_special_tokens = True
    texts = ODD + pq.read_table(f"{sf0001}/documents.parquet")["text"].to_pylist() + ODD
    want = [peer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [token_ids(t, path).tolist() for t in texts] == want
    for size in (1, 1000, 1 << 22):
        got = []
        for _, block in text_blocks(pa.array(texts), size):
            ids, at = block_token_ids(block, path)
            got += [x.tolist() for x in np.split(ids, at[1:-1])]
        assert got == want


def test_long_white_space():
    path = tokenizer_file(BYTE_BPE)
    assert (token_ids(" " * 2_000_000, path) == token_ids(" ", path)[0]).all()
