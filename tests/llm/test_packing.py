import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from rivulet.llm.packing import Packer, pack_documents
from rivulet.llm.tokens import BytePairEncoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_are_the_tokenizers_own():
    tokenizer = Tokenizer.from_file(PATH)
    with open(PATH, encoding="utf-8") as file:
        encoder = BytePairEncoder(file.read())
    rng = random.Random(9)
    letters = list(" \t\n\r\x0b\x1c\x85\u00a0\u2003 'stredvml09é́ñ½漢字🙂.,_-") + ["<|endoftext|>", "  "]
    for _ in range(3000):
        text = "".join(rng.choices(letters, k=rng.randint(0, 25)))
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_long_runs_of_blanks():
    tokenizer = Tokenizer.from_file(PATH)
    with open(PATH, encoding="utf-8") as file:
        encoder = BytePairEncoder(file.read())
    for run in (" " * 1_200_000, "\n" * 20_000 + "\u00a0" * 9, " \t" * 5_000 + "\u3000"):
        for text in (run, f"a{run}b", f"{run}.", f"x {run}", f"1{run}\x1cé{run}<|endoftext|>{run}'s"):
            assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(encoder.encode("a" + " " * 5_000_000 + "b")) == len(tokenizer.encode(" " * 5_000_000).ids) + 1


def test_packer_places_every_token_once_without_padding():
    rng = random.Random(10)
    for lengths in ([1], [2048], [700] * 50, [rng.randint(1, 900) for _ in range(3000)], [int(rng.paretovariate(0.8)) for _ in range(2000)]):
        packer = Packer(2048, 0)
        for key, length in enumerate(lengths):
            packer.add(key, np.arange(length, dtype="<u4").tobytes())
        packer.finish()
        ends, filled = [0] * len(lengths), defaultdict(int)
        for key, start, length, _, total, sequence, offset in sorted(packer.pieces, key=lambda p: (p[0], p[1])):
            assert start == ends[key] and total == lengths[key] and length > 0
            ends[key] += length
        for *_, length, _, _, sequence, offset in sorted(packer.pieces, key=lambda p: p[5:]):
            assert offset == filled[sequence]
            filled[sequence] += length
        assert ends == lengths
        assert all(n <= 2048 and n & (n - 1) == 0 for n in filled.values())


def test_odd_rows(odd_docs, no_docs):
    tokenizer = Tokenizer.from_file(PATH)
    texts = [r.text or "" for r in odd_docs.collect()]
    pieces = pack_documents(odd_docs, PATH).collect()
    whole = sorted((p.doc_tokens, p.ids_crc32) for p in pieces if p.length == p.doc_tokens)
    ids = [[*tokenizer.encode(t, add_special_tokens=False).ids, 1] for t in texts]
    assert sum(p.length for p in pieces) == sum(map(len, ids))
    want = {(len(i), zlib.crc32(np.array(i, "<u4").tobytes())) for i in ids}
    assert set(whole) <= want and (1, zlib.crc32(b"\1\0\0\0")) in whole
    assert pack_documents(no_docs, PATH).count() == 0
