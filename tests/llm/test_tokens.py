"""Token counts and token ids against the libraries themselves; made-up texts with odd white space."""

import os
import random
import zlib
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from regionpanel.llm import token_codes, token_counts

PARTS = [" ", "  ", "\n", "\n ", "\t", "a", "Th", "é", "ß", "▁", "'s", "12", "!", "<|endoftext|>", "<s>", "　", "\xa0", "\x1c",
         "日本", "😀", "\r", "​", "\x85", "-", "word", "word", "."]


def texts(n=3000):
    dice = random.Random(3)
    return ["".join(dice.choices(PARTS, k=dice.randint(0, 12))) for _ in range(n)] + ["", "one two\nthree", "x" * 5000, "long word " * 3000]


def tokenizer_file(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, name), "rb") as file:
        return file.read()


def test_lengths_equal_the_library():
    import sentencepiece

    model = tokenizer_file("piece_bpe_32k.model")
    library, lengths = sentencepiece.SentencePieceProcessor(model_proto=model), token_counts.WordLengths(model)
    for text in texts():
        assert lengths.count(text) == len(library.encode(text)), repr(text[:80])


def test_ids_equal_the_library():
    from tokenizers import Tokenizer

    data = tokenizer_file("byte_bpe_50k.json")
    library, words = Tokenizer.from_buffer(data), token_codes.WordIds(data)
    for text in texts():
        assert np.frombuffer(words.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text[:80])


@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 4000])
def test_codes_round_trip_and_random_access(n):
    ids = np.random.default_rng(n).choice([0, 3, 255, 256, 70_000, 2**32 - 1], n)
    codes = token_codes.Codes(token_codes.pack(ids))
    assert (codes.all() == ids).all()
    assert all(codes.at(i) == ids[i] for i in range(n))
    with pytest.raises(IndexError):
        codes.at(n)


def odd_docs(spark):
    rows = [(7, "b b"), (3, None), (None, "no id"), (5, ""), (5, ""), (1, "word " * 40_000), (7, "a\n\nb")]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_tokens", F.lit("other"))


def test_counts_of_odd_rows(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    lengths = token_counts.WordLengths(model)
    docs = odd_docs(spark)
    got = sorted(map(tuple, token_counts.token_counts(docs, model).collect()), key=repr)
    want = sorted(((r.doc_id, len((r.text or "").encode()), lengths.count(r.text), lengths.count(r.text) > 4096) for r in docs.collect()), key=repr)
    assert got == want
    assert token_counts.token_counts(docs.limit(0), model).count() == 0


def test_written_ids_in_order(spark, monkeypatch):
    data = tokenizer_file("byte_bpe_50k.json")
    words, docs = token_codes.WordIds(data), odd_docs(spark)
    table = token_codes.write_token_codes(docs, data)
    groups = [pq.ParquetFile(unquote(urlparse(file).path)).metadata.row_group(0) for file in table.inputFiles()]
    assert {group.column(k).compression for group in groups for k in range(group.num_columns)} == {"UNCOMPRESSED"}
    rows = sorted(token_codes.read_documents(table).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 1, 3, 5, 5, 7, 7]
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:k]) for k in range(len(rows))]
    end = np.array([2], "<u4").tobytes()
    assert sorted(r.ids_crc32 for r in rows) == sorted(zlib.crc32(words.encode(r.text or "") + end) for r in docs.collect())
    total = rows[-1].start + rows[-1].n_tokens
    assert token_codes.ids_at(table, [0, total - 1, rows[2].start])[total - 1] == 2
    assert token_codes.read_documents(token_codes.write_token_codes(docs.limit(0), data)).count() == 0
