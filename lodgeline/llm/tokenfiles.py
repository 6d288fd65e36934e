"""Token ids of a corpus in binary files, with Elias-Fano encoded document boundaries.

Each shard is a pair of files: ``*.ids`` is the concatenated id array (little-endian, 2 or 4 bytes an id), and
``*.idx`` holds, for the documents in it, the boundaries and the document ids, both as Elias-Fano sequences.  Such a
sequence takes about two bits a value more than the logarithm of the mean gap, and its select samples return any value
without a table of 64-bit offsets.  A training job maps the ids into memory and asks ``EliasFano`` where a document
starts.

Shards follow each other in ascending document id.  A task writes its files under names that no other attempt uses;
only the names that a finished task reports get into the manifest, so lost executors leave no half-written shard in it.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeline.llm.common import stored, worker_state
from lodgeline.session import workspace

MANIFEST = "shard int, path string, n_docs bigint, n_null bigint, n_ids bigint, width int"
#: Every so many values the position of a value's bit is kept for ``select``.
SAMPLE = 256
#: Words of which a task remembers the ids.
REMEMBERED = 700_000
#: A single space between other characters: a byte-level tokenizer starts a new piece there in any case.
_GAP, _WIDE = re.compile(r"(?<=\S) (?=\S)"), re.compile(r"\s\s")
#: Latin letters, and the text of which a byte-level tokenizer's pieces are known: they, ASCII and no other letters or digits.
_LETTERS = r"A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F"
_KNOWN_TEXT = re.compile(rf"[\x00-\x7F{_LETTERS}]*")
#: Letters and then ASCII punctuation without the apostrophe: two pieces.
_PLAIN = re.compile(rf"([{_LETTERS}]+)([!-&(-/:-@\[-`{{-~]*)")
#: All pieces of such a text.
_PIECES = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTERS}]+| ?[0-9]+| ?[^\s0-9{_LETTERS}]+|\s+(?!\S)|\s+", re.ASCII)
#: The characters that stand for bytes in byte-level vocabularies: printable ones for themselves, the others from 256 on.
_HIDDEN = [*range(33), *range(127, 161), 173]
_BYTE_CHARS = {byte: 256 + i for i, byte in enumerate(_HIDDEN)}


class EliasFano:
    """A non-decreasing sequence of non-negative integers in near-minimal space.

    The low bits of each value are packed side by side.  The high parts are a bit string in which value ``i`` sets
    bit ``high + i``; finding the ``i``-th set bit (select) gives the value back.
    """

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.n, self.low_bits, self.low, self.high, self.samples = n, low_bits, low, high, samples

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        low_bits = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        low = np.packbits((values[:, None] >> np.arange(low_bits)) & 1, bitorder="little") if low_bits else np.empty(0, np.uint8)
        at = (values >> low_bits) + np.arange(n)
        high = np.zeros(int(at[-1]) // 8 + 1 if n else 0, np.uint8)
        np.bitwise_or.at(high, at // 8, (1 << (at % 8)).astype(np.uint8))
        return cls(n, low_bits, low, high, at[::SAMPLE].astype(np.uint32 if not n or at[-1] < 2**32 else np.uint64))

    def select(self, i: int) -> int:
        """Value ``i``; reads a few bytes after the nearest sample."""
        at = int(self.samples[i // SAMPLE])
        left, byte = i % SAMPLE, at // 8
        bits = int(self.high[byte]) >> at % 8 << at % 8
        while bits.bit_count() <= left:
            left -= bits.bit_count()
            byte += 1
            bits = int(self.high[byte])
        for _ in range(left):
            bits &= bits - 1
        high = 8 * byte + (bits & -bits).bit_length() - 1 - i
        first = i * self.low_bits
        part = int.from_bytes(self.low[first // 8 : (first + self.low_bits + 7) // 8].tobytes(), "little")
        return high << self.low_bits | part >> first % 8 & (1 << self.low_bits) - 1

    def values(self) -> np.ndarray:
        """All values as 64-bit integers."""
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - np.arange(self.n)
        low = np.unpackbits(self.low, bitorder="little", count=self.n * self.low_bits).reshape(self.n, self.low_bits)
        return (high << self.low_bits) + low @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def to_bytes(self) -> bytes:
        head = struct.pack("<5Q", self.n, self.low_bits, len(self.low), len(self.high), self.samples.itemsize)
        return head + self.low.tobytes() + self.high.tobytes() + self.samples.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> tuple[EliasFano, bytes]:
        """The sequence at the start of ``data``, and what follows it."""
        n, low_bits, n_low, n_high, width = struct.unpack_from("<5Q", data)
        ends = np.cumsum([40, n_low, n_high, -(-n // SAMPLE) * width]).tolist()
        low, high, samples = (np.frombuffer(data[a:b], t) for a, b, t in zip(ends, ends[1:], (np.uint8, np.uint8, f"<u{width}")))
        return cls(n, low_bits, low, high, samples), data[ends[-1] :]


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))


class _Known(dict):
    """Ids by word; those of a new word are found when it is first asked for."""

    def __init__(self, find: Callable[[str], bytes]):
        self.find = find

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.find(word)
        return ids


class Encoder:
    """Token ids of texts.

    A byte-level tokenizer without a normalizer treats each word by itself, so each is looked up once and then remembered;
    words of Latin letters and ASCII characters go straight to the tokenizer's merge model.  Any other tokenizer gets whole texts.
    """

    def __init__(self, tokenizer_file: str, end_id: int, dtype: str):
        from tokenizers import Tokenizer

        self.tokenizer, self.dtype, self.width = Tokenizer.from_file(tokenizer_file), dtype, np.dtype(dtype).itemsize
        self.model = self.tokenizer.model
        before = self.tokenizer.pre_tokenizer
        self.by_word = type(before).__name__ == "ByteLevel" and not before.add_prefix_space and before.use_regex and self.tokenizer.normalizer is None
        self.end = np.array([end_id], dtype).tobytes()
        # tokens that the tokenizer finds in a text before it cuts it into pieces
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.before = {"": {}, " ": {}}  # the words of the previous generation
        self._forget()

    def _forget(self) -> None:
        self.pieces = _Known(self._piece)
        self.first, self.later = (_Known(partial(self._word, before)) for before in ("", " "))  # words at the start, and after a space

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch(texts, add_special_tokens=False)
        return [np.array(f.ids, self.dtype).tobytes() for f in found]

    def _piece(self, piece: str) -> bytes:
        if piece.isascii() and piece.isprintable():
            chars = piece.replace(" ", chr(_BYTE_CHARS[32]))
        else:
            chars = piece.encode().decode("latin-1").translate(_BYTE_CHARS)
        return b"".join([t.id.to_bytes(self.width, "little") for t in self.model.tokenize(chars)])

    def _word(self, before: str, word: str) -> bytes:
        if word in self.before[before]:
            return self.before[before][word]
        if plain := _PLAIN.fullmatch(word):
            letters, tail = plain.groups()
            ids = (self.later if before else self.first).get(letters) or self._piece(before + letters)
            return ids + self.pieces[tail] if tail else ids
        if _KNOWN_TEXT.fullmatch(word) and not any(token in word for token in self.added):
            return b"".join([self.pieces[piece] for piece in _PIECES.findall(before + word)])
        return self._whole([before + word])[0]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, with the end id."""
        if not self.by_word:
            return [ids + self.end for ids in self._whole(texts)]
        if len(self.later) + len(self.first) + len(self.pieces) > REMEMBERED // 2:
            # words that come up again are taken over from here; the others go with the next generation
            self.before = {"": self.first, " ": self.later}
            self._forget()
        later = self.later.__getitem__
        parts = (_GAP.split(t) if _WIDE.search(t) else t.split(" ") for t in texts)
        return [b"".join([self.first[p[0]], *map(later, p[1:]), self.end]) for p in parts]


def write_tokens(docs: DataFrame, tokenizer_file: str, end_id: int, doc_id: str = "doc_id", text: str = "text", width: int = 2, out: str | None = None) -> DataFrame:
    """Encode ``text``, append ``end_id`` to each document, write the shards and return their manifest.

    Documents stand in ascending ``doc_id`` (an integer), those without one first.  Null and empty texts have only the
    end id.  Rows that share an id are all written, ordered by their text.  ``width`` is the bytes an id takes.  ``out``
    is a folder that all executors reach, by default one in the shared work folder.  An empty table gives no shards.
    """
    out, dtype = out or workspace(docs.sparkSession, "tokens"), f"<u{width}"

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        encoder, ends, ids, n_null, at = None, [], [], 0, 0
        files, path = _open(f"{out}/{uuid.uuid4().hex}")
        for rows in batches:
            if not len(rows):
                continue
            if encoder is None:
                encoder = worker_state().setdefault(("encoder", tokenizer_file, end_id, dtype), None) or Encoder(tokenizer_file, end_id, dtype)
                worker_state()["encoder", tokenizer_file, end_id, dtype] = encoder
                files.create_dir(path.rpartition("/")[0])
                sink = files.open_output_stream(f"{path}.ids")
            n_null += int(rows["doc_id"].isna().sum())
            ids.append(rows["doc_id"].dropna().to_numpy("int64"))
            for start in range(0, len(rows), 200):
                parts = encoder.encode(rows["text"].iloc[start : start + 200].fillna("").tolist())
                ends.append(at + np.cumsum([len(p) // width for p in parts]))
                at = int(ends[-1][-1])
                sink.write(b"".join(parts))
        if encoder is not None:
            sink.close()
            known = np.concatenate(ids)
            least = int(known[0]) if len(known) else 0
            with files.open_output_stream(f"{path}.idx") as index:
                index.write(EliasFano.of(np.concatenate(ends)).to_bytes() + EliasFano.of(known - least).to_bytes() + struct.pack("<q", least))
            name = path.rpartition("/")[2]
            yield pd.DataFrame([(TaskContext.get().partitionId(), f"{out}/{name}", sum(map(len, ends)), n_null, at, width)], columns=[c.split()[0] for c in MANIFEST.split(", ")])

    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    return stored(rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInPandas(write, MANIFEST), "manifest")


def read_tokens(manifest: DataFrame) -> DataFrame:
    """Documents of the shards: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it, and ``ids`` are little-endian 32-bit integers.
    """
    before = F.sum("n_ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))  # a row a shard
    shards = manifest.withColumn("before", F.coalesce(before, F.lit(0)))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard in (row for rows in batches for row in rows.itertuples()):
            files, path = _open(shard.path)
            with files.open_input_stream(f"{path}.idx") as index:
                ends, rest = EliasFano.from_bytes(index.read())
                ids, rest = EliasFano.from_bytes(rest)
            ends = ends.values()
            starts = np.concatenate([[0], ends[:-1]])
            doc_ids = pd.array([None] * shard.n_null + (ids.values() + struct.unpack("<q", rest)[0]).tolist(), "Int64")
            with files.open_input_stream(f"{path}.ids") as source:
                for i in range(0, len(ends), 500):
                    a, b = starts[i : i + 500], ends[i : i + 500]
                    part = np.frombuffer(source.read(int(b[-1] - a[0]) * shard.width), f"<u{shard.width}").astype("<u4")
                    yield pd.DataFrame({"doc_id": doc_ids[i : i + 500], "start": a + shard.before, "n_tokens": b - a, "ids": [part[x:y].tobytes() for x, y in zip(a - a[0], b - a[0])]})

    dealt = shards.repartition(max(1, manifest.count()), "shard")
    return dealt.mapInPandas(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
