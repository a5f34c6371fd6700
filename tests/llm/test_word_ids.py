"""Token ids of single words, put together from parts, against the tokenizer's own."""

import os
import random

import pytest

pytest.importorskip("curbstone.llm")
from curbstone.llm.packing import WordTokenizer
from tokenizers import Tokenizer


def test_random_words_get_the_tokenizers_ids():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rnd = random.Random(11)
    ranges = [(33, 126)] * 4 + [(0xA1, 0x24F), (0x300, 0x36F), (0x370, 0x52F), (0x5D0, 0x6FF), (0x900, 0x97F), (0x1E00, 0x1FFF), (0x2010, 0x218F), (0x2460, 0x24FF), (0x3041, 0x30FF),
                              (0x4E00, 0x4FFF), (0xAC00, 0xAD00), (0x1F600, 0x1F64F)]
    char = lambda: chr(rnd.randint(*rnd.choice(ranges)))
    # Invented words, many of them followed by punctuation.
    words = ["BELEDİYESİ,", "İ.", "ǅ!", "don't,", "x²;", "½,", "ß?", "é,", "'s", "it's,", "<|endoftext|>,"]
    words += ["".join(char() for _ in range(rnd.randint(1, 6))) + rnd.choice(["", "", ",", "!?", "...", "'s", ").", "'"]) for _ in range(20_000)]
    known = WordTokenizer(tokenizer, {})
    texts = [" ".join(words[i:i + 20]) for i in range(0, len(words), 20)] + words[:2000]
    found = known.encode([t.encode() for t in texts])
    wrong = [t for t, ids in zip(texts, found) if b"".join(i.to_bytes(4, "little") for i in tokenizer.encode(t, add_special_tokens=False).ids) != ids]
    assert not wrong
