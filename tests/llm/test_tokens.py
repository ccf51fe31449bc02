import os
import random

import numpy as np
from tokenizers import Tokenizer

from trialframe.llm.bpe import Codec, Vocabulary, encode_and_decode

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_tokens_and_text_equal_the_library():
    library, codec, draw = Tokenizer.from_file(PATH), Codec(Vocabulary.read(PATH)), random.Random(3)
    odd = "abcxyzABC'sS ΣσÉé́<|endoftext|>0½\n\t\x1c　中文😀-_"
    texts = ["", " ", "<|startoftext|>a<|endoftext|>", "ab" * 3000, "a" * 97, "It's  WE'LL 12.5", *("".join(draw.choices(odd, k=70)) for _ in range(500))]
    for text, ids in zip(texts, codec.encode(texts)):
        wanted = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == wanted, text
        assert codec.decode(ids) == library.decode(wanted, skip_special_tokens=False)


def test_null_text_has_no_tokens_and_other_columns_stay(texts):
    rows = {r.doc_id: r for r in encode_and_decode(texts([(1, None), (2, "Hello world"), (2, "Hello world")]), PATH).collect()}
    assert (rows[1].n_tokens, rows[1].decoded, rows[1].spans) == (0, "", "x")
    assert rows[2].decoded == "hello</w> world</w>"
    assert encode_and_decode(texts([]), PATH).count() == 0
