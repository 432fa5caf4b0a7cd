"""Word hashes, and the operators that tell words apart by them."""

import zlib

import numpy as np
from pyspark.sql import functions as F

from touchline.llm.mixing import train_mixing_model
from touchline.llm.near_duplicates import near_duplicates
from touchline.llm.packing import pack_pieces, token_pieces, tokenizer_file
from touchline.llm.scoring import score_documents
from touchline.llm.text import SPACES, word_hashes, word_spans


def look_alikes() -> tuple[str, str]:
    """Two words of 1024 letters that every polynomial hash modulo a power of two takes for one."""
    word = "a"
    while len(word) < 1024:
        word += word.translate(str.maketrans("ab", "ba"))
    return word, word.translate(str.maketrans("ab", "ba"))


def test_words_have_their_own_hashes():
    words = [*look_alikes(), *("x" * n for n in range(1, 1100)), "xy", "yx", "x\0", "é"]
    data = np.frombuffer(" ".join(words + words).encode(), np.uint8)
    hashes = word_hashes(data, *word_spans(data, np.array([0, len(data)]), SPACES)[:2])
    assert (hashes[: len(words)] == hashes[len(words) :]).all()
    assert len(np.unique(hashes)) == len(words)


def test_look_alikes_keep_their_own_results(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    docs = spark.createDataFrame(list(enumerate(look_alikes())), "doc_id long, text string").coalesce(1)
    assert {r["component_id"] for r in near_duplicates(docs, words=1, percent=90).collect()} == {0, 1}
    packed = pack_pieces(token_pieces(docs, tokenizer_file())).where("start = 0").collect()
    for doc, text in enumerate(look_alikes()):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0][:1024]
        assert [r["ids_crc32"] for r in packed if r["doc_id"] == doc] == [zlib.crc32(np.array(ids, "<u4").tobytes())]
    scored = score_documents(docs, F.col("doc_id") == 0, train_mixing_model(docs)).select("doc_id", "n_known")
    assert {tuple(r) for r in scored.collect()} == {(0, 2), (1, 1)}
