"""SentencePiece encoding and decoding of many texts with a given model.

Texts are split into words, each marked in front by the spaces before it.  The distinct
words are sorted, which puts them in the order of a depth-first walk through their trie:
a word keeps the forward table of all letters it shares with the word before and only
the rest is computed.  For a unigram model the table holds the best score of each prefix
(Viterbi).  For a merge model (BPE) it holds the last token of each prefix, which is the one
token that could follow the tokens before it without ever merging into them.  Both
give the ids of the SentencePiece library.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Score of a character that no piece covers, below the least score.
UNKNOWN_PENALTY = 10.0
#: Bytes of text whose distinct words are encoded together.
BATCH = 16 << 20
#: Tokens that are decoded together.
DECODED = 1 << 18


@dataclass
class PieceModel:
    """The pieces of a model.  Holds no library object, so it travels to tasks as it is.

    `scores` has each piece's id and score; `ends` has them as well, and None for strings
    that other pieces end with.
    """

    scores: dict[str, tuple[int, float]]
    ends: dict[str, tuple[int, float] | None]
    bytes_of: list[bytes]
    byte_ids: list[int]
    unknown_id: int
    merges: bool
    unknown_score: float
    _fits: dict[tuple[int, int], bool] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a .model file without text normalisation whose pieces stay within words."""
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules, kind = model.normalizer_spec, model.trainer_spec.model_type
        normal = {p.piece: (i, p.score) for i, p in enumerate(model.pieces) if p.type == p.NORMAL}
        plain = not rules.precompiled_charsmap and not rules.remove_extra_whitespaces and rules.add_dummy_prefix and rules.escape_whitespaces
        if not plain or kind not in (1, 2) or any(SPACE in p.lstrip(SPACE) or "\n" in p for p in normal):
            raise ValueError(f"{path} normalises texts, joins words or is neither a unigram nor a merge model")
        byte_ids = [i for i, p in enumerate(model.pieces) if p.type == p.BYTE]
        unknown = next(i for i, p in enumerate(model.pieces) if p.type == p.UNKNOWN)
        shown = [p.piece.replace(SPACE, " ").encode() if p.type == p.NORMAL else b"" for p in model.pieces]
        shown[unknown] = " ⁇ ".encode()
        for value, i in enumerate(byte_ids):
            shown[i] = bytes([value])
        ends = dict.fromkeys(p[i:] for p in normal for i in range(len(p))) | normal
        return cls(normal, ends, shown, byte_ids, unknown, kind == 2, min((x for _, x in normal.values()), default=0.0) - UNKNOWN_PENALTY)

    def _follows(self, first: str, second: str) -> bool:
        """Whether merging the letters of both, best piece first, ends with exactly these two tokens."""
        parts, border = [*first, *second], len(first)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                piece = self.scores.get(parts[i] + parts[i + 1])
                if piece and (best is None or piece[1] > best):
                    best, at = piece[1], i
            if best is None:
                return parts == [first, second] if first else len(parts) == 1
            if at + 1 == border:
                return False
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            border -= at < border

    def _extend(self, word: str, table: list[tuple[int, int, float]]) -> None:
        """Add the rows of the word's further prefixes: start and id of the last token, score so far."""
        ends, fits = self.ends, self._fits
        for end in range(len(table), len(word) + 1):
            found = None
            for start in range(end - 1, -1, -1):
                piece = ends.get(word[start:end], ())
                if piece is None:
                    continue
                if not piece:
                    break
                if not self.merges:
                    total = table[start][2] + piece[1]
                    if found is None or total > found[2]:
                        found = (start, piece[0], total)
                    continue
                before_start, before, _ = table[start]
                fit = fits.get((before, piece[0]))
                if fit is None:
                    first = "" if before < 0 else word[before_start:start]
                    fit = fits[before, piece[0]] = self._follows(first, word[start:end])
                if fit:
                    found = (start, piece[0], 0.0)
                    break
            if found is None or not self.merges and word[end - 1] not in self.scores:
                lone = (end - 1, -1, table[end - 1][2] + self.unknown_score)
                found = lone if found is None or lone[2] > found[2] else found
            table.append(found)

    def _ids(self, word: str, table: list[tuple[int, int, float]]) -> list[int]:
        ids, end = [], len(word)
        while end:
            start, token, _ = table[end]
            if token >= 0:
                ids.append(token)
            elif self.byte_ids:
                ids += [self.byte_ids[b] for b in reversed(word[start:end].encode())]
            elif not ids or ids[-1] != self.unknown_id:  # neighbours without a piece are one unknown token
                ids.append(self.unknown_id)
            end = start
        return ids[::-1]

    def encode_words(self, words: Sequence[str]) -> list[list[int]]:
        """Ids of sorted distinct words."""
        out, before = [], ""
        table: list[tuple[int, int, float]] = [(0, -1, 0.0)]
        for word in words:
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del table[shared + 1 :]
            self._extend(word, table)
            out.append(self._ids(word, table))
            before = word
        return out

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts of lists of ids."""
        sizes = np.array([len(x) for x in self.bytes_of])
        data = np.frombuffer(b"".join(self.bytes_of) + b" ", dtype=np.uint8)
        starts, tokens = np.cumsum(sizes) - sizes, ids.flatten().to_numpy()
        pieces = []
        for at in range(0, len(tokens), DECODED):
            part = tokens[at : at + DECODED]
            size = sizes[part]
            ends = np.cumsum(size)
            pieces.append(data[np.arange(ends[-1]) + np.repeat(starts[part] - ends + size, size)].tobytes())
        text = b"".join(pieces)
        counts = ids.value_lengths().fill_null(0).to_numpy()
        total = np.concatenate([[0], np.cumsum(sizes[tokens], dtype=np.int64)])
        bounds = total[np.concatenate([[0], np.cumsum(counts)])].tolist()
        return pa.array([text[a:b].decode(errors="replace").removeprefix(" ") for a, b in zip(bounds, bounds[1:])], pa.string())


_WORD = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")


def _marked_words(texts: pa.Array) -> pa.Array:
    """The marked words of each text; empty ones have no tokens."""
    texts = texts.cast(pa.large_string()).fill_null("")
    marked = pc.replace_substring(pc.replace_substring(texts, " ", f" {SPACE}"), "\n", " \n ")
    none, mark = (pa.scalar(x, pa.large_string()) for x in ("", SPACE))
    marked = pc.if_else(pc.equal(texts, none), none, pc.binary_join_element_wise(mark, marked, none))
    # Several spaces mark one word, which takes a closer look.
    several = pc.match_substring_regex(texts, f"^ |  |{SPACE}")
    if pc.any(several).as_py():
        found = [" ".join(_WORD.findall(SPACE + x.replace(" ", SPACE))) for x in texts.filter(several).to_pylist()]
        marked = pc.replace_with_mask(marked, several, pa.array(found, pa.large_string()))
    return pc.split_pattern(marked, " ")


def _encoded(model: PieceModel, texts: pa.Array) -> pa.ListArray:
    """Ids of a run of texts."""
    words = _marked_words(texts)
    counts = pc.list_value_length(words).to_numpy()
    words = words.flatten().dictionary_encode()
    order = pc.sort_indices(words.dictionary).to_numpy()
    ids = model.encode_words(words.dictionary.take(order).to_pylist())
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    flat = np.fromiter(chain.from_iterable(ids), np.int32, int(sizes.sum()))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    use = place[words.indices.to_numpy()]
    size, start = sizes[use], (np.cumsum(sizes) - sizes)[use]
    total = np.concatenate([[0], np.cumsum(size)])
    values = flat[np.arange(total[-1]) + np.repeat(start - total[:-1], size)]
    offsets = total[np.concatenate([[0], np.cumsum(counts)])]
    return pa.LargeListArray.from_arrays(pa.array(offsets), pa.array(values)).cast(pa.list_(pa.int32()))


def _runs(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in runs of about `BATCH` bytes."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    starts = np.unique(ends // BATCH, return_index=True)[1]
    for a, b in zip(starts, np.append(starts[1:], len(ends))):
        yield texts.slice(a, b - a)


def encode_texts(docs: DataFrame, model_path: str, text: str = "text", name: str = "tokens") -> DataFrame:
    """Add the column `name`: the text's ids under the model at `model_path`.

    A null or empty text has no ids.  All rows and columns stay; a column already called
    `name` is replaced.  The model is read here and sent to the tasks.
    """
    model = PieceModel.load(model_path)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        runs = [_encoded(model, run) for run in _runs(texts)]
        return pa.concat_arrays(runs) if runs else pa.array([], pa.list_(pa.int32()))

    return docs.withColumn(name, encode(F.col(text)))


def decode_tokens(docs: DataFrame, model_path: str, tokens: str = "tokens", name: str = "decoded") -> DataFrame:
    """Add the column `name`: the text that the ids in `tokens` stand for; null ids give an empty text.

    The text is the one encoded, but for the mark U+2581 itself, which becomes a space.
    """
    model = PieceModel.load(model_path)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return model.decode(ids)

    return docs.withColumn(name, decode(F.col(tokens)))


def encoding_report(docs: DataFrame, model_path: str) -> DataFrame:
    """Per document its ids, their number, and whether they decode to the text again."""
    model = PieceModel.load(model_path)

    @F.arrow_udf("tokens array<int>, round_trip boolean")
    def encode(texts: pa.Array) -> pa.Array:
        runs = []
        for run in _runs(texts):
            ids = _encoded(model, run)
            runs.append(pa.StructArray.from_arrays([ids, pc.equal(model.decode(ids), run.fill_null(""))], ["tokens", "round_trip"]))
        return pa.concat_arrays(runs) if runs else pa.array([], pa.struct([("tokens", pa.list_(pa.int32())), ("round_trip", pa.bool_())]))

    done = docs.select("doc_id", encode("text").alias("done"))
    return done.select("doc_id", F.size("done.tokens").cast("long").alias("n_tokens"), "done.tokens", "done.round_trip")
