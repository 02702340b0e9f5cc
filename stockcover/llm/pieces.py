"""Piece vocabularies with byte fallback: exact BPE encoding and decoding, and unigram token counts.

Both read the vocabulary of a SentencePiece model file. Spaces become ``▁`` and no piece holds one
after another character, so a text falls apart into short runs that are encoded on their own;
each worker remembers the latest runs.

*Encoding* is exact BPE by backtracking: an Aho-Corasick automaton gives the longest piece at each
position; a piece may follow another if merging their joined text yields just those two; where
none fits, the position is marked as failed and the piece before it is shortened.

*Token counts* use the same pieces as a unigram vocabulary: the automaton enumerates the matches
and dynamic programming carries best score and number of pieces. At equal scores the longest last
piece wins, as in unigram tokenizers, and a character outside the vocabulary counts its bytes.
"""

from __future__ import annotations

import hashlib
import os
import re
from functools import lru_cache
from itertools import groupby

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2

from stockcover.llm.texts import map_texts, table, utf8

SPACE = "▁"
REMEMBERED = 400_000  # runs a worker remembers; a quarter where other steps need the memory
RUN = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
NORMAL, BYTE = 1, 6  # types of pieces in a model file


class Pieces:
    """The vocabulary of a model file whose normalisation leaves texts as they are."""

    def __init__(self, model: bytes, remembered: int = REMEMBERED):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        self.pieces = [p.piece for p in proto.pieces]
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
        if (rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
                or len(self.bytes) != 256 or len(self.ids) + 256 + 3 != len(self.pieces)
                or any(SPACE in p.lstrip(SPACE) for p in self.ids)):
            raise ValueError("needs a model with byte fallback, no normalisation and no piece across words")
        self.surfaces = [piece.replace(SPACE, " ").encode() for piece in self.pieces]
        for value, i in self.bytes.items():
            self.surfaces[i] = bytes([value])
        self.letters = {c for piece in self.ids for c in piece if c in self.ids}
        self.matches = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.fits = lru_cache(1 << 20)(self._fits)
        self.encoded = lru_cache(remembered)(self._encoded)
        self.count_run = lru_cache(remembered)(self._count_run)

    def forget(self) -> None:
        for remembered in (self.fits, self.encoded, self.count_run):
            remembered.cache_clear()

    def runs(self, text: str) -> list[str]:
        return RUN.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def merge(self, text: str) -> list[str]:
        """Plain BPE: the pair with the best score merges first, the leftmost of equals."""
        parts = list(text)
        while True:
            best = max(((self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ids),
                       default=None)
            if best is None:
                return parts
            at = -best[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _fits(self, left: str, right: str) -> bool:
        return self.merge(left + right) == [piece for piece in (left, right) if piece]

    def _split(self, run: str) -> list[str]:
        """The pieces of a run of known characters."""
        longest = [0] * len(run)
        for end, (size, _) in self.matches.iter(run):
            longest[end - size + 1] = size  # a later end is a longer match
        failed, out, at, size = bytearray(len(run) + 1), [], 0, longest[0]
        while at < len(run):
            before = out[-1] if out else ""
            while size and not (not failed[at + size] and run[at:at + size] in self.ids
                                and self.fits(before, run[at:at + size])):
                size -= 1
            if size:
                out.append(run[at:at + size])
                at += size
                size = longest[at] if at < len(run) else 0
            else:
                failed[at] = 1
                size = len(out.pop()) - 1
                at -= size + 1
        return out

    def encode_run(self, run: str) -> list[int]:
        if self.letters.issuperset(run):
            return [self.ids[p] for p in self._split(run)]
        out: list[int] = []
        for known, part in groupby(run, self.letters.__contains__):
            part = "".join(part)
            out += [self.ids[p] for p in self._split(part)] if known else [self.bytes[b] for b in part.encode()]
        return out

    def encode(self, text: str) -> list[int]:
        return [i for run in self.runs(text) for i in self.encode_run(run)]

    def surface(self, ids: list[int]) -> bytes:
        """The text of pieces inside a sequence."""
        return b"".join(map(self.surfaces.__getitem__, ids))

    def decode(self, ids: list[int]) -> str:
        return self.surface(ids).decode("utf-8", "replace").removeprefix(" ")

    def _encoded(self, run: str) -> tuple[int, bytes, bytes]:
        """Of a run: number of ids, the ids with commas, and the text they decode to."""
        ids = self.encode_run(run)
        return len(ids), ",".join(map(str, ids)).encode(), self.surface(ids)

    def _count_run(self, run: str) -> int:
        """Pieces on the best unigram path over a run."""
        total = 0
        for known, part in groupby(run, self.letters.__contains__):
            part = "".join(part)
            if not known:
                total += len(part.encode())
                continue
            best, pieces = [0.0] + [float("-inf")] * len(part), [0] * (len(part) + 1)
            for end, (size, score) in self.matches.iter(part):  # of one end's matches the longest comes first
                start = end + 1 - size
                found = best[start] + score
                if found > best[end + 1]:
                    best[end + 1], pieces[end + 1] = found, pieces[start] + 1
            total += pieces[-1]
        return total

    def count(self, text: str) -> int:
        return sum(map(self.count_run, self.runs(text)))


@lru_cache(1)
def load(model: bytes, remembered: int = REMEMBERED) -> Pieces:
    """One vocabulary per worker process."""
    return Pieces(model, remembered)


def model_file(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """The model, read where the job starts; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Per document row: ``doc_id, ids`` (array of piece ids) and ``decoded``, the text they give.

    Null and empty texts have no ids. Repeated rows give repeated results.
    """
    def encode(text: bytes) -> tuple:
        pieces = load(model)
        ids = pieces.encode(text.decode())
        return ids, pieces.decode(ids)
    return map_texts(docs.select("doc_id", utf8().alias("text")), encode, "ids array<int>, decoded string",
                     lambda: load(model).forget())


def encoding_digests(docs: DataFrame, model: bytes, forget: bool = False) -> DataFrame:
    """Per document row: ``doc_id, n_tokens`` and SHA-256 digests of its ids, joined by commas, and
    of the text that they decode to: enough to compare encodings without storing them.

    Workers remember encoded runs for their next task, which is faster. With ``forget`` they remember fewer, and
    each task frees them at its end, for jobs whose other steps need the memory."""
    remembered = REMEMBERED // 4 if forget else REMEMBERED

    def digest(text: bytes) -> tuple:
        pieces = load(model, remembered)
        runs = [pieces.encoded(run) for run in pieces.runs(text.decode())]
        return (sum(run[0] for run in runs), hashlib.sha256(b",".join(run[1] for run in runs)).hexdigest(),
                hashlib.sha256(b"".join(run[2] for run in runs).removeprefix(b" ")).hexdigest())
    return map_texts(docs.select("doc_id", utf8().alias("text")), digest,
                     "n_tokens long, ids_sha256 string, decoded_sha256 string",
                     lambda: load(model, remembered).forget() if forget else None)


def count_tokens(docs: DataFrame, model: bytes) -> DataFrame:
    """Per document row: ``doc_id, n_tokens`` on the best unigram path; null and empty texts have 0."""
    return map_texts(docs.select("doc_id", utf8().alias("text")), lambda text: (load(model).count(text.decode()),),
                     "n_tokens long", lambda: load(model).forget())


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded with the 32k piece vocabulary."""
    return encoding_digests(table(spark, data_dir, "documents"), model_file())


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document."""
    return count_tokens(table(spark, data_dir, "documents"), model_file())
