import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from kiroku.llm import subwords

ODD = ["", " ", "  a", "a  b   ", "\n\t\r\n x", "é漢字🎉", "a▁b", "\0\0 end", "abcabc" * 3000, "<s> </s> <0x41>", "½ ﬁ", "    return x;\n"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], subwords.MODEL)


@pytest.fixture(scope="module")
def pieces(path):
    return subwords.read_pieces(path)


def texts(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    return [r.text for r in docs.limit(60).collect()] + ODD


def test_without_dropout_ids_are_those_of_the_model(spark, path, pieces):
    rows = texts(spark)
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: r.token_ids for r in subwords.encode_texts(docs, pieces, F.col("doc_id"), dropout=0).collect()}
    model = SentencePieceProcessor(model_file=path)
    assert all(got[i] == model.encode(text) for i, text in enumerate(rows) if "▁" not in text)


def test_dropout_varies_pieces_and_loses_nothing(spark, pieces):
    rows = texts(spark)
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(rows)] + [(None, None, ""), (None, "x", "")], "doc_id long, text string, token_ids string")
    found = [
        {r.doc_id: r for r in subwords.decode_texts(subwords.encode_texts(docs, pieces, F.col("doc_id"), 0.3, seed), pieces).filter("doc_id is not null").repartition(3).collect()}
        for seed in (1, 1, 2)
    ]
    assert all(found[s][i].decoded == text for s in (0, 2) for i, text in enumerate(rows))
    assert found[0] == found[1]
    assert sum(found[0][i].token_ids != found[2][i].token_ids for i in range(60)) > 55
    usual = sum(map(len, subwords.split_texts(rows[:60], range(60), pieces)))
    assert sum(len(found[0][i].token_ids) for i in range(60)) > 1.1 * usual


def test_dropout_varies_each_place_of_a_word(spark, pieces):
    docs = spark.createDataFrame([(i, "international " * 200) for i in range(2)], "doc_id long, text string")
    word, ways = next(subwords.split_texts(["international"], [0], pieces)).tolist(), []
    for row in subwords.encode_texts(docs, pieces, F.col("doc_id"), 0.2).collect():
        text, found = subwords.decoded(row.token_ids, pieces), []
        assert text == "international " * 200
        for i in row.token_ids:
            if pieces.texts[i].startswith(b" "):
                found.append([])
            found[-1].append(i)
        ways.append([tuple(x) for x in found])
    assert len(set(ways[0])) > 8 and ways[0] != ways[1]
    assert tuple(word) in ways[0]


def one_by_one(text, key, pieces, dropout):
    """Merges each word by itself, searching all its pairs in every turn."""
    offers, found = dict(zip(pieces.pairs.tolist(), pieces.offers.tolist())), []
    words = pieces.word.findall(" " + text if text else "")
    for word, own in zip(words, subwords._place_keys(key, 0, len(words)).tolist()):
        symbols, barred = [int(pieces.chars[ord(c)]) for c in word], set()
        while open_pairs := [
            (offers[(a << 21) + b], i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if (a << 21) + b in offers and i not in barred
        ]:
            best, i = min(open_pairs)
            own = (own * 1664525 + 1013904223) % 2**32
            if dropout and own < int(dropout * 2**32):
                barred.add(i)  # until a neighbour merges
                continue
            symbols[i : i + 2] = [best % 2**21]
            barred = {j - (j > i) for j in barred if j not in (i - 1, i, i + 1)}
        for s in symbols:
            found += [s] if s >= 0 else [pieces.first_byte + b for b in chr(-1 - s).encode("utf-8", "surrogatepass")]
    return found


@pytest.mark.parametrize("held, block", [(3, 5), (100_000, 1 << 18)])
def test_batches_merge_as_words_do_one_by_one(spark, pieces, monkeypatch, held, block):
    monkeypatch.setattr(subwords, "_HELD", held)
    monkeypatch.setattr(subwords, "_BLOCK", block)
    rows = [t[:600] for t in texts(spark)] + [None, " unbelievable responsibilities of 12345 x", "abcde" * 20]
    rows.remove("abcabc" * 100)  # longer words are taken from a heap, which a skipped pair leaves for good
    rows = [t for t in rows if t is None or all(len(w) <= 48 for w in pieces.word.findall(" " + t))]
    for dropout in (0, 0.1, 0.5):
        got = list(subwords.split_texts(rows, range(len(rows)), pieces, dropout))
        assert [None if ids is None else ids.tolist() for ids in got] == [None if t is None else one_by_one(t, k, pieces, dropout) for k, t in enumerate(rows)]


def test_skips_come_at_the_rate_of_dropout():
    skips = subwords.first_skips(subwords._place_keys(-5, 0, 3000), 0.1)
    assert abs(np.mean(skips >= 5) - 0.9**5) < 0.04


def test_long_words_merge_like_short_ones(pieces):
    for word in {w for t in ODD + ["international", "thathere"] for w in pieces.word.findall(" " + t) if len(w) < 48}:
        symbols = subwords._symbols(word, pieces)
        rows, _ = subwords._merged_rows(symbols[None].copy(), pieces, 0, np.zeros(1, np.uint32))
        assert rows.tolist() == subwords._merged_long(symbols.tolist(), pieces, 0, 0)


def test_long_texts_keep_their_words_whole(pieces, monkeypatch):
    monkeypatch.setattr(subwords, "_BLOCK", 5)
    for text in [" one  two   three.four  ", " ", "      x", " " + "ab" * 50, *(" " + t for t in ODD)]:
        blocks = list(subwords._word_blocks(text, pieces.word))
        assert [w for block in blocks for w in block] == pieces.word.findall(text)
        assert "".join(w for block in blocks for w in block) == text


def test_null_and_empty(spark, pieces):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    got = subwords.decode_texts(subwords.encode_texts(docs, pieces, F.col("doc_id")), pieces)
    assert [tuple(r) for r in got.orderBy("doc_id").collect()] == [(1, None, None, None), (2, "", [], "")]
    got = subwords.encode_texts(docs, pieces, F.col("doc_id"), lossless="text").orderBy("doc_id")
    assert [tuple(r) for r in got.collect()] == [(1, True, None), (2, True, [])]
    assert subwords.encode_texts(docs.limit(0), pieces, F.col("doc_id")).count() == 0
