"""Count a text's tokens without building them.

A byte-pair vocabulary is compiled into a deterministic transducer: each
transition reads one character and says by how much the token count changes.
The change can be negative, as a new character may join earlier tokens into one.

The compilation rests on one property of byte-pair encoding: a series of tokens
is the encoding of its text exactly when each neighbouring pair is the encoding
of the two joined.  So the encoding of a text ends in the one token that agrees
with the encoding of what stands before it, and a state needs to remember only
those earlier places from which a vocabulary entry can still reach.  States are
compiled when a text first needs them and stay with the worker process.

Texts are cut into chunks before each run of spaces.  No entry reaches across
such a cut, so every state moves to the same one there: the state map of a chunk
is a constant and a count, and composing the maps of a text means adding up the
counts.  That sum can be taken in any grouping, and repeated chunks are walked
once.

Null and empty texts have no tokens.  Characters outside the vocabulary count one
token for each UTF-8 byte.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.staging import text_of
from lodestar.sources.tables import read_table

SPACE = "▁"
CHUNK = re.compile(f"{SPACE}+[^{SPACE}]*")
MAX_TOKENS = 4096
# Chunks whose counts a worker keeps, and states it keeps compiled.
CACHED_CHUNKS = 500_000
MAX_STATES = 400_000


class Transducer:
    """Token counts of chunks under a vocabulary of ``{entry: score}``; higher scores join first."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.prefixes = {e[:n] for e in scores for n in range(1, len(e))}
        self.forget()

    def forget(self) -> None:
        """Drop all compiled states."""
        self.fits = functools.cache(self._fits)
        self.states: dict[tuple, dict] = {}
        self.start = self._state((("", "", 0),))

    def encode(self, text: str) -> list[str]:
        """Join neighbours with the highest score, leftmost first, until none can be joined."""
        parts = list(text)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _fits(self, before: str, token: str) -> bool:
        return self.encode(before + token) == ([before, token] if before else [token])

    def _state(self, reach: tuple) -> dict:
        """The transitions of a state.

        ``reach`` lists, for each earlier place from which an entry may still
        grow: the characters since then, the last token before it, and the
        count there less the count now.
        """
        return self.states.setdefault(reach, {None: reach})

    def _compile(self, state: dict, char: str) -> tuple[int, dict]:
        grown = [(since + char, before, count) for since, before, count in state[None]]
        for text, before, count in grown:
            if (text in self.scores or len(text) == 1) and self.fits(before, text):
                last, change = text, count + (1 if text in self.scores else len(text.encode()))
                break
        reach = tuple((t, b, c - change) for t, b, c in grown if t in self.prefixes) + (("", last, 0),)
        state[char] = change, self._state(reach)
        return state[char]

    def count(self, chunk: str) -> int:
        if len(self.states) > MAX_STATES:
            self.forget()
        state, total = self.start, 0
        for char in chunk:
            change, state = state.get(char) or self._compile(state, char)
            total += change
        return total


class ChunkCounts(dict):
    """Counts by chunk, worked out on first use."""

    def __init__(self, transducer: Transducer):
        super().__init__()
        self.transducer = transducer

    def __missing__(self, chunk: str) -> int:
        if len(self) >= CACHED_CHUNKS:
            self.clear()
        self[chunk] = count = self.transducer.count(chunk)
        return count

    def tokens(self, text: str) -> int:
        return sum(map(self.__getitem__, CHUNK.findall(SPACE + text.replace(" ", SPACE)))) if text else 0


@functools.cache
def compiled(path: str) -> ChunkCounts:
    """The transducer of a sentencepiece model; one for each worker process."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special = lambda i: model.is_byte(i) or model.is_control(i) or model.is_unknown(i)
    scores = {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size()) if not special(i)}
    if any(SPACE in entry.lstrip(SPACE) for entry in scores):
        raise ValueError("vocabulary entries may hold spaces only at their start")
    return ChunkCounts(Transducer(scores))


def count_tokens(documents: DataFrame, model: str, limit: int = MAX_TOKENS) -> DataFrame:
    """Bytes and tokens of each text; ``model`` is a file that every executor has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = compiled(model)
        for batch in batches:
            tokens = pa.array([counts.tokens(text.as_py()) for text in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), tokens],
                                             ["doc_id", "n_bytes", "n_tokens"])

    text = text_of()
    return (documents.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
            .mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def count_document_tokens(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Token counts of all documents; ``model`` defaults to the file in the folder TOKENIZER_DIR names."""
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, folder, "documents"), path)
