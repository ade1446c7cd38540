import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coverstats.llm import bpe, jobs
from tests.llm.texts import frame, mixed

PIECES = ["'s", "'re", "'", "'ll", " ", "  ", "\n", "\t", "\xa0", "a", "bc", "é", "1", "²", "٣", "!", "?!", "<|endoftext|>", "<|endof", "ab" * 40, "aaaa", "漢字", "👍", "\x1c", "\x00", "S", "the", "\r\n"]


@pytest.fixture(scope="module")
def path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return jobs.vocabulary_path()


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def test_ids_counts_and_texts_equal_the_library(path, library):
    texts = [*mixed(PIECES, 3000), "a" * 3000, "漢" * 2000, "x1" * 50_000]
    vocabulary, column = bpe.Vocabulary(path), pa.array(texts)
    expected = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    ids = vocabulary.encode(column)
    assert ids.to_pylist() == expected
    assert vocabulary.count(column).tolist() == [len(e) for e in expected]
    assert vocabulary.decode(ids).to_pylist() == [t or "" for t in texts]


def test_patterned_long_words_are_told_apart(path, library):
    """Two made-up words of 1,024 letters whose letters are swapped: sums of powers cannot tell them apart."""
    one = "".join("ab"[bin(i).count("1") % 2] for i in range(1024))
    texts = [one, one.translate({97: 98, 98: 97}), one[:100], one[100:200]]
    ids = bpe.Vocabulary(path).encode(pa.array(texts))
    assert ids.to_pylist() == [library.encode(t).ids for t in texts]


def test_partial_characters_decode_as_in_the_library(path, library):
    ids = library.encode("漢é").ids
    lists = [ids[:1], ids[1:], [], None]
    assert bpe.Vocabulary(path).decode(pa.array(lists, pa.list_(pa.int32()))).to_pylist() == [library.decode(i or [], skip_special_tokens=False) for i in lists]


def test_new_columns_replace_those_of_the_same_name(spark, path):
    docs = frame(spark, ["one two", None, ""]).withColumn("N_Tokens", F.lit("old")).withColumn("ids", F.lit(0))
    rows = bpe.encode_decode(bpe.token_counts(docs, path), path).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_tokens, len(r.ids), r.decoded) for r in rows] == [(7, 2, 2, "one two"), (0, 0, 0, ""), (0, 0, 0, "")]
    assert bpe.encode_decode(docs.limit(0), path).count() == 0
