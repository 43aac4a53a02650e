"""Tokenize whole documents and split the ids into pieces that fit a training sequence.

Token ids are stored as packed 4-byte little-endian integers.
"""

import itertools
import json
import os
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from citeloom.llm.documents import utf8_bytes
from citeloom.llm.tasks import Columns, as_columns, map_chunks

ID_BYTES = 4

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_WORD_CACHE_SIZE = 1_000_000
_WHITE_SPACE_PROBE = " It's  one,\ttwo\n\n3 4\r\né\x0b!\x0c? 's end "


class _CachingEncoder:
    """A tokenizer wrapper that caches token ids per word if the tokenizer ignores whitespace."""

    def __init__(self, definition: str) -> None:
        config = {**json.loads(definition), "truncation": None, "padding": None}
        self._tokenizer = Tokenizer.from_str(json.dumps(config))
        self._known: dict[bytes, bytes] = {}
        text_ids, *word_ids = self._encode(
            [_WHITE_SPACE_PROBE.encode(), *_WHITE_SPACE_PROBE.encode().split()]
        )
        self._goes_by_words = text_ids == b"".join(word_ids)

    def _encode(self, texts: Sequence[bytes]) -> list[bytes]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]

    def __call__(self, text: bytes) -> bytes:
        if not self._goes_by_words:
            return self._encode([text])[0]
        if len(self._known) > _WORD_CACHE_SIZE:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            self._known = dict(
                itertools.islice(self._known.items(), _WORD_CACHE_SIZE * 3 // 4)
            )
        words = text.split()
        ids = list(map(self._known.get, words))
        if cache_misses := [i for i, cached in enumerate(ids) if cached is None]:
            new_words = list({words[i] for i in cache_misses})
            self._known.update(zip(new_words, self._encode(new_words)))
            for i in cache_misses:
                ids[i] = self._known[words[i]]
        return b"".join(ids)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    # Each task has one core, and thread pool overhead exceeds the cost of encoding a few words.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return _CachingEncoder(definition)


def _tokenize_chunk(
    chunk: pa.RecordBatch, definition: str, max_length: int, end_id: int
) -> Columns:
    encode = _get_encoder(definition)

    def iter_pieces() -> Iterator[tuple]:
        for doc_id, text in zip(chunk["doc_id"].to_pylist(), chunk["text"].to_pylist()):
            ids = encode(text) + end_id.to_bytes(ID_BYTES, "little")
            n_tokens = len(ids) // ID_BYTES
            for start in range(0, n_tokens, max_length):
                piece = ids[start * ID_BYTES : (start + max_length) * ID_BYTES]
                yield doc_id, start, len(piece) // ID_BYTES, n_tokens, piece

    return as_columns("doc_id start length doc_tokens ids", iter_pieces())


def tokenize_into_pieces(
    documents: DataFrame, tokenizer: Tokenizer, max_length: int, end_id: int
) -> DataFrame:
    """Return one ``(doc_id, start, length, doc_tokens, ids)`` row per piece of each document.

    Documents are encoded without special tokens and terminated with ``end_id``; null text yields
    only ``end_id``. Every piece except the last has ``max_length`` ids. Duplicate input rows
    produce duplicate pieces.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), utf8_bytes().alias("text"))
    tokenize = partial(
        _tokenize_chunk,
        definition=tokenizer.to_str(),
        max_length=max_length,
        end_id=end_id,
    )
    return map_chunks(texts, tokenize, _PIECE_SCHEMA)
