"""SentencePiece encoding with merge dropout, and exact decoding.

Merges are taken from an agenda, the best-scored first.  With dropout, each one that
comes up is skipped if a hash of the seed, the text's key, the word's place and the
merge's turn says so.  The same seed gives the same pieces again; another seed,
text or place gives other pieces that decode to the same text.

Words of equal length are merged together, as rows of a matrix that each take their
own best merge in every turn.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiroku.llm.shingles import mix
from kiroku.tables import table

MODEL = "piece_bpe_32k.model"
DROPOUT = 0.1
#: Words that are merged together, from as many texts as it takes.
_HELD = 50_000
#: Texts whose ids a task returns at a time.
_ROWS = 500
#: Longer words are merged one by one.
_SHORT = 48
#: Characters of a text whose words are held at a time; the next break ends them.
_BLOCK = 1 << 18
_BREAK = re.compile("[^ ](?= )")
_NEVER = 1 << 62
_SPACE = "▁"
#: Spaces with the letters, or with the other characters, that follow them.
_WORD = re.compile(r" *[^\W\d_²]+| *(?:[\d_²]|[^\w ])+| +")
#: The same for models whose pieces join letters to other characters.
_WIDE_WORD = re.compile(" +[^ ]*")
#: Turns for which skips are looked up ahead; words that take more are always merged with their own.
_TURNS = 16
_STEP, _ADD = 1664525, 1013904223
_CHARS = 21  # bits that hold any code point
_ID = (1 << _CHARS) - 1
_NONE = 983_039  # no piece has this id


@dataclass
class Pieces:
    """What merging needs of a model, in numbers.

    A symbol is the id of a piece or, for a character that is no piece, -1 less its
    code point; ``chars`` has the symbol of every code point.  ``pairs`` has what may
    merge, two neighbouring symbols packed as ``(left << 21) + right``, in ascending
    order, and ``offers`` the pieces they merge to, packed as ``(rank << 21) + id``.
    ``word`` cuts a text where no piece can join its sides.
    """

    word: re.Pattern[str]
    chars: np.ndarray
    pairs: np.ndarray
    offers: np.ndarray
    first_byte: int
    texts: list[bytes]


def read_pieces(model_path: str) -> Pieces:
    """Read a byte-pair SentencePiece model with byte fallback and a leading space."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    every = range(model.vocab_size())
    usual = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    ids = {model.id_to_piece(i): i for i in usual}
    first = model.piece_to_id("<0x00>")
    texts = [bytes([i - first]) if model.is_byte(i) else b"" for i in every]
    pairs = {}
    for piece, i in ids.items():
        texts[i] = piece.replace(_SPACE, " ").encode()
        for cut in range(1, len(piece)):
            left, right = (ids.get(part, -1 - ord(part) if len(part) == 1 else None) for part in (piece[:cut], piece[cut:]))
            if left is not None and right is not None:
                pairs[(left << _CHARS) + right] = (round(-model.get_score(i)) << _CHARS) + i
    chars = -1 - np.arange(0x110000)
    for piece, i in ids.items():
        if len(piece) == 1 and piece != _SPACE:
            chars[ord(piece)] = i
    chars[ord(" ")] = ids[_SPACE]
    whole = all(_WORD.fullmatch(piece.replace(_SPACE, " ")) for piece in ids)
    packed = np.array(sorted(pairs.items()), np.int64).reshape(-1, 2)
    return Pieces(_WORD if whole else _WIDE_WORD, chars, packed[:, 0].copy(), packed[:, 1].copy(), first, texts)


def _offered(left: np.ndarray, right: np.ndarray, pieces: Pieces) -> np.ndarray:
    """What neighbouring symbols merge to, ``_NEVER`` if they don't."""
    pair = (left << _CHARS) + right
    at = np.minimum(np.searchsorted(pieces.pairs, pair), len(pieces.pairs) - 1)
    return np.where(pieces.pairs[at] == pair, pieces.offers[at], _NEVER)


def _merged_rows(symbols: np.ndarray, pieces: Pieces, dropout: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge words of one length, a row each; returns all their symbols and how many each word has left."""
    n, width = symbols.shape[0], symbols.shape[1] + 1
    # All rows lie in one array, each with an end that merges with nothing.
    held = np.concatenate([symbols, np.full((n, 1), _NONE)], axis=1).ravel()
    after = np.arange(1, len(held) + 1)
    before = after - 2
    agenda = np.append(_offered(held[:-1], held[1:], pieces), _NEVER)
    rows, keys = np.arange(n), keys.copy()
    while len(rows):
        offers = agenda.reshape(n, width)
        at = (offers if len(rows) == n else offers[rows]).argmin(axis=1) + rows * width
        best = agenda[at]
        going = best < _NEVER
        if not going.all():
            rows, at, best, keys = rows[going], at[going], best[going], keys[going]
        if dropout:
            keys = keys * np.uint32(_STEP) + np.uint32(_ADD)
            skipped = keys < dropout
            agenda[at[skipped]] = _NEVER
            at, best = at[~skipped], best[~skipped]
        gone, made, left = after[at], best & _ID, before[at]
        right = after[gone]
        held[at], held[gone], agenda[gone] = made, _NONE, _NEVER
        after[at], before[right] = right, at
        agenda[at] = _offered(made, held[right], pieces)
        agenda[left] = _offered(held[left], made, pieces)
    alive = held != _NONE
    return held[alive], alive.reshape(n, width).sum(axis=1)


def _merged_long(symbols: list[int], pieces: Pieces, dropout: int, key: int) -> list[int]:
    """Merge a word of any length, with a heap as agenda."""
    n = len(symbols)
    before, after = list(range(-1, n - 1)), [*range(1, n), -1]
    pairs = np.array(symbols[:-1], np.int64), np.array(symbols[1:], np.int64)
    agenda = [(offer, i, i + 1, (symbols[i] << _CHARS) + symbols[i + 1]) for i, offer in enumerate(_offered(*pairs, pieces).tolist()) if offer < _NEVER]
    heapq.heapify(agenda)
    while agenda:
        best, left, right, pair = heapq.heappop(agenda)
        if symbols[left] is None or symbols[right] is None or (symbols[left] << _CHARS) + symbols[right] != pair:
            continue
        if dropout:
            key = (key * _STEP + _ADD) & 0xFFFFFFFF
            if key < dropout:
                continue
        symbols[left], symbols[right] = best & _ID, None
        after[left] = after[right]
        if after[left] >= 0:
            before[after[left]] = left
        for a, b in ((before[left], left), (left, after[left])):
            if a >= 0 and b >= 0:
                pair = (symbols[a] << _CHARS) + symbols[b]
                at = int(pieces.pairs.searchsorted(pair))
                if at < len(pieces.pairs) and pieces.pairs[at] == pair:
                    heapq.heappush(agenda, (int(pieces.offers[at]), a, b, pair))
    return [symbol for symbol in symbols if symbol is not None]


def _symbols(text: str, pieces: Pieces) -> np.ndarray:
    return pieces.chars[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]


def _spelled(symbols: np.ndarray, lengths: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """``symbols`` with the bytes of characters that are no piece, and the words' new lengths."""
    strange = symbols < 0
    if not strange.any():
        return symbols, lengths
    codes = [chr(-1 - s).encode("utf-8", "surrogatepass") for s in symbols[strange].tolist()]
    sizes = np.ones(len(symbols), np.int64)
    sizes[strange] = list(map(len, codes))
    spelled = np.repeat(symbols, sizes)
    spelled[np.repeat(strange, sizes)] = pieces.first_byte + np.frombuffer(b"".join(codes), np.uint8).astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(lengths)])]
    return spelled, np.diff(ends)


def split_words(words: list[str], pieces: Pieces, dropout: float = 0.0, keys: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The piece ids of many matches of ``pieces.word``, each with its own 32-bit key.

    Returns all ids, and for each word the place of its first one, their number, and the
    number of merges.
    """
    limit = int(dropout * (1 << 32))
    keys = np.zeros(len(words), np.uint32) if keys is None else keys
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(sizes, kind="stable")
    found, lengths = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for at in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1) if words else []:
        size = int(sizes[at[0]])
        if size <= _SHORT:
            symbols = _symbols("".join([words[i] for i in at.tolist()]), pieces).reshape(-1, size)
            rows, left = _merged_rows(symbols, pieces, limit, keys[at])
        else:
            each = [_merged_long(_symbols(words[i], pieces).tolist(), pieces, limit, int(keys[i])) for i in at.tolist()]
            rows, left = np.concatenate(each), np.array(list(map(len, each)))
        found.append(rows)
        lengths.append(left)
    left = np.concatenate(lengths)
    ids, spelled = _spelled(np.concatenate(found), left, pieces)
    starts, counts, merges = (np.empty(len(words), np.int64) for _ in range(3))
    starts[order], counts[order], merges[order] = np.cumsum(spelled) - spelled, spelled, sizes[order] - left
    return ids, starts, counts, merges


def _draws(turns: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors and summands that give a word's hash in each of the first turns from its key."""
    powers = np.multiply.accumulate(np.array([1] + [_STEP] * turns, np.uint32), dtype=np.uint32)
    return powers[1:], np.add.accumulate(powers[:-1], dtype=np.uint32) * np.uint32(_ADD)


_FACTORS, _SUMS = _draws(_TURNS)


def first_skips(keys: np.ndarray, dropout: float) -> np.ndarray:
    """The first turn from 0 on in which merging skips, ``_TURNS`` if it is none of the first."""
    skips = keys[:, None] * _FACTORS + _SUMS < np.uint32(dropout * (1 << 32))
    return np.where(skips.any(axis=1), skips.argmax(axis=1), _TURNS)


def _place_keys(text_key: int, start: int, count: int) -> np.ndarray:
    """A 32-bit key for each of ``count`` words of a text from place ``start`` on."""
    places = np.arange(start + 1, start + count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mix(places + np.uint64(text_key & 0xFFFFFFFFFFFFFFFF)) >> np.uint64(32)).astype(np.uint32)


def _word_blocks(text: str, word: re.Pattern[str]) -> Iterator[list[str]]:
    """The words of a text in lists of bounded length, parted where a space follows a word."""
    start = 0
    while start < len(text):
        found = _BREAK.search(text, start + _BLOCK)
        end = found.end() if found else len(text)
        yield word.findall(text, start, end)
        start = end


def split_texts(texts: Iterable[str | None], keys: Iterable[int], pieces: Pieces, dropout: float = 0.0) -> Iterator[np.ndarray | None]:
    """The piece ids of whole texts; a null text has null, an empty one none."""

    def ids_of(held: list[tuple[list[str], np.ndarray]]) -> Iterator[np.ndarray]:
        words, own = list(chain.from_iterable(words for words, _ in held)), np.concatenate([keys for _, keys in held])
        number = {word: i for i, word in enumerate(dict.fromkeys(words))}
        ids, starts, counts, merges = split_words(list(number), pieces)
        each = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
        starts, counts = starts[each], counts[each]
        if dropout:
            # Without a skip in its usual turns a word has its usual pieces.
            skips = first_skips(own, dropout)
            changed = np.flatnonzero((skips < merges[each]) | (merges[each] > _TURNS))
            more, starts[changed], counts[changed], _ = split_words([words[i] for i in changed.tolist()], pieces, dropout, own[changed])
            starts[changed] += len(ids)
            ids = np.concatenate([ids, more])
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = ids[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], counts)].astype(np.int32)
        return np.split(ids, ends[np.cumsum([len(words) for words, _ in held])[:-1]])

    done: list[list[np.ndarray] | None] = []  # the ids of the texts that aren't returned yet
    held, owners, size = [], [], 0

    def settle() -> None:
        for parts, ids in zip(owners, ids_of(held) if held else []):
            parts.append(ids)
        held.clear()
        owners.clear()

    for text, key in zip(texts, keys):
        done.append(None if text is None else [])
        place = 0
        for words in _word_blocks(" " + text if text else "", pieces.word):
            held.append((words, _place_keys(key, place, len(words))))
            owners.append(done[-1])
            place, size = place + len(words), size + len(words)
            if size > _HELD:
                settle()
                size = 0
        if not held:
            yield from map(_joined, done)
            done = []
    settle()
    yield from map(_joined, done)


def _joined(parts: list[np.ndarray] | None) -> np.ndarray | None:
    return None if parts is None else np.concatenate([np.empty(0, np.int32), *parts])


def decoded(ids: np.ndarray | list[int], pieces: Pieces) -> str:
    """The text of piece ids, without the leading space that encoding adds."""
    return b"".join([pieces.texts[i] for i in ids]).decode("utf-8", "surrogatepass")[1:]


def encode_texts(
    docs: DataFrame, pieces: Pieces, key: Column, dropout: float = DROPOUT, seed: int = 0, text_col: str = "text", lossless: str | None = None,
) -> DataFrame:
    """Add ``token_ids``, the piece ids of each whole text.

    Merges are skipped by ``key`` and the place of the word, so that texts of other keys,
    and the words of one text, differ in how they are split.  With ``dropout`` 0 the ids are the model's usual ones,
    except that U+2581 is kept apart from a space.  A null text has null ids, an
    empty one none.  ``lossless`` names a column to add that says whether the ids give
    the text again when they are decoded.  Existing columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    @F.pandas_udf("ids array<int>, same boolean")
    def encoded(columns: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        pieces = shared.value
        for texts, keys in columns:
            every = split_texts(texts, keys, pieces, dropout)
            for first in range(0, len(texts), _ROWS):  # few at a time, as ids take more room than texts
                ids = list(islice(every, _ROWS))
                same = [found is None or decoded(found, pieces) == text for text, found in zip(texts[first:], ids)] if lossless else None
                yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "same": same})

    found = docs.withColumn("token_ids", encoded(F.col(text_col), F.xxhash64(F.lit(seed), key)))
    same = {lossless: F.col("token_ids.same")} if lossless else {}
    return found.withColumns({"token_ids": F.col("token_ids.ids"), **same})


def decode_texts(encoded: DataFrame, pieces: Pieces, out: str = "decoded") -> DataFrame:
    """Add the texts of ``token_ids`` as the column ``out``; null ids give null."""
    shared = encoded.sparkSession.sparkContext.broadcast(pieces)

    @F.pandas_udf("string")
    def texts(column: pd.Series) -> pd.Series:
        return pd.Series([None if ids is None else decoded(ids, shared.value) for ids in column], dtype=object)

    return encoded.withColumn(out, texts("token_ids"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document as piece ids with merge dropout, decoded again to check it."""
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = encode_texts(docs, pieces, F.col("doc_id"), lossless="lossless")
    return found.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", "lossless")
