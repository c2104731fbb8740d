"""What a worker remembers while it encodes texts stays within a fixed size."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tickwatch.llm import workers
from tickwatch.llm.bpe import BytePairs
from tickwatch.llm.token_files import ChunkEncoder


def _texts():
    """Made-up texts for the test: long ones without spaces, and many different words."""
    draw = random.Random(3)
    han = ["".join(chr(draw.randrange(0x4E00, 0x9FA5)) for _ in range(1000)) for _ in range(150)]
    words = [" ".join("".join(draw.choices("abcdefghij", k=draw.randint(1, 90))) for _ in range(60)) for _ in range(100)]
    return [*han, *words, *han[:5]]


@pytest.mark.parametrize("kind, file, tables", [
    (BytePairs, "byte_bpe_50k.json", ["compatible", "words"]),
    (ChunkEncoder, "word_bpe_49k.json", ["chunks", "words"]),
])
def test_long_texts_without_spaces(vocabularies, monkeypatch, kind, file, tables):
    monkeypatch.setattr(workers, "REMEMBERED_BYTES", 100_000)
    with open(os.path.join(vocabularies, file), encoding="utf-8") as model:
        text = model.read()
    encoder, library = kind(text), Tokenizer.from_str(text)
    library.no_truncation()
    library.no_padding()
    for text in _texts():
        ids = np.frombuffer(encoder.encode(text), dtype="<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
        for table in (getattr(encoder, name) for name in tables):
            assert table.bytes <= 100_000
            assert all(len(key) <= workers.REMEMBERED_LENGTH for key in table if isinstance(key, str))
