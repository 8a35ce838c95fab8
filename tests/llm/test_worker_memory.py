"""What Python workers remember, and what they give back."""

from __future__ import annotations

import os
import subprocess
import sys
import tracemalloc

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from wardflow.llm import pieces, shingles
from wardflow.llm.arrow_text import utf8_buffer
from wardflow.llm.line_dedup import _long_lines
from wardflow.llm.pieces import PieceEncoder
from wardflow.llm.token_files import TOKENIZER, _joined_encoder


def _counting_encoder():
    """An encoder whose ids are the code points of a piece; it notes all pieces that it is given."""
    asked: list[str] = []

    def encode(some: list[str]) -> tuple[np.ndarray, np.ndarray]:
        asked.extend(some)
        return np.array([ord(c) for piece in some for c in piece], np.int32), np.array([len(piece) for piece in some])

    return PieceEncoder(encode), asked


def _ids(encoder: PieceEncoder, texts: list[str]) -> list[str]:
    flat, ends = encoder.ids(*utf8_buffer(pa.array(texts)))
    return ["".join(map(chr, flat[a:b])) for a, b in zip(ends[:-1], ends[1:])]


def test_pieces_met_again_are_not_encoded_again(monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 50)
    encoder, asked = _counting_encoder()
    for k in range(30):
        texts = ["the quick brown fox", " ".join(f"rare{k}x{i}" for i in range(20)), ""]
        assert _ids(encoder, texts) == texts
    assert asked.count(" quick") == 1
    assert len(encoder.slots) < 100


def test_a_word_is_encoded_once_whatever_mark_follows():
    encoder, asked = _counting_encoder()
    texts = ["a fox, a fox. a fox", "a fox; a fox's (fox)"]
    assert _ids(encoder, texts) == texts
    assert asked.count(" fox") == 1 and " fox," not in asked


def test_joined_pieces_have_the_ids_of_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as f:
        vocabulary = f.read()
    plain = Tokenizer.from_str(vocabulary)
    plain.encode_special_tokens = True
    signs = ["a", "Zed", "don't", "'s", "'", "é", "ß", "7", "42", ",", ".", "-", "|", "<|endoftext|>", "語", "\u00a0", "\u2003", " ", "  ", "\n", "\t", "…"]
    rng = np.random.default_rng(3)
    texts = ["".join(rng.choice(signs, n)) for n in rng.integers(0, 40, 3000)]
    flat, ends = PieceEncoder(_joined_encoder(vocabulary)).ids(*utf8_buffer(pa.array(texts)))
    for text, a, b in zip(texts, ends[:-1], ends[1:]):
        assert flat[a:b].tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_long_power_tables_are_not_kept():
    long, inverse = shingles.powers(3_000_000)
    assert len(long) == 3_000_000 and (long[-5:] * inverse[2_999_995:3_000_000] == 1).all()
    assert sum(table.nbytes for table in shingles._POWERS) < 10_000_000


def test_memory_of_a_batch_goes_back_to_the_system():
    script = """
import re
import numpy as np, pyarrow as pa
from wardflow.llm.arrow_text import text_blocks

def held():
    with open("/proc/self/smaps_rollup") as f:
        return int(re.search(r"Pss_Anon:\\s+(\\d+)", f.read())[1]) // 1024

before = held()
columns = [pa.array(["x" * 1000] * 10_000) for _ in range(20)]
del columns
list(text_blocks(np.array([0, 10])))
print(held() - before)
"""
    run = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, check=True)
    assert int(run.stdout) < 50  # of 200 MB


def test_lines_of_a_large_batch_are_hashed_in_little_memory():
    column = pa.array(["\n".join(f"line {i} of text {k}, long enough to count" for i in range(50)) for k in range(4000)])
    tracemalloc.start()
    found = sum(len(line) for _, _, line, _, _ in _long_lines(column))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 200_000
    assert peak < 5 * column.nbytes  # 8 MB of text
