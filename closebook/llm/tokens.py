"""Token counting and encoding on Arrow batches.

Rows are re-batched by byte size, and texts are split at boundaries that no token crosses, so the tokenizer
never receives a long text. The pieces are mostly recurring words, so each worker encodes a piece once
and caches the result. The token IDs are identical to those from encoding the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from closebook.llm import arrays
from closebook.llm.memo import ArrowCache, kept_between_tasks

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
TOKEN_ID_DTYPE = np.dtype("<u4")
BATCH_BYTES = 2 << 20
# Uncached words are encoded in chunks of this size, joined into one string by a single-token separator.
PIECES_PER_CHUNK = 256
PIECE_SEPARATOR = " ~"

# Texts are split before ASCII whitespace that follows non-whitespace, and before these punctuation marks after a letter.
OTHER, SPACE, MARK, LETTER, MULTIBYTE = range(5)
BYTE_CLASSES = arrays.build_byte_class_table(
    bytes(range(0x21, 0x7F)),
    bytes(range(0x21)) + b"\x7f",
    b".,;:!?#$%&*)",
    bytes([*range(0x41, 0x5B), *range(0x61, 0x7B)]),
    others=MULTIBYTE,
)
# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
WHITESPACE_PENULTIMATE_BYTES = (0xC2, 0x9A, 0xA0, 0x80, 0x81)
# Synthetic text covering the edge cases where splitting is safe for some tokenizers but not others.
PROBE_TEXT = " It's 12 345, of the e.g. (a);  b.\n\nc \n d!? f(x).y http://x.com\té ́ ΟΔΟΣ   日本 a.\r\n\tb\n  "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file: `.json` for the tokenizers library, `.model` for SentencePiece.

    The content is broadcast, so executors need no local copy. Its size is independent of the data volume.
    """

    suffix: str
    content: bytes

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> Vocabulary:
        """Load a tokenizer file from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
        path = Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"{name} is neither a .json nor a .model file")
        return cls(path.suffix, path.read_bytes())


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, name: str = "n_tokens"
) -> DataFrame:
    """Add a column with the token count of each row's full text, or 0 if the text is null or empty.

    No special tokens are added, and truncation and padding are disabled. Special tokens already in a text
    are counted according to the tokenizer library's rules.
    """
    return docs.withColumn(
        name, make_token_counter(docs.sparkSession, vocabulary)("text")
    )


def make_token_counter(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[Column | str], Column]:
    """Return a UDF that counts tokens in any text column, e.g. for a chat `TokenBudget` to limit window sizes."""
    broadcast_vocabulary = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with worker_encoder(broadcast_vocabulary.value) as encoder:
            for texts in batches:
                for batch_slice in arrays.slice_by_bytes(texts, BATCH_BYTES):
                    yield pa.array(encoder.lengths(texts[batch_slice]))

    return token_count


@kept_between_tasks
def worker_encoder(vocabulary: Vocabulary) -> Encoder:
    """Create one encoder per Python worker, so its cache is reused across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(vocabulary)


class Encoder:
    """Encodes text batches piece by piece, falling back to whole texts if splitting changes the IDs of `PROBE_TEXT`."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        if vocabulary.suffix == ".model":
            processor, special_tokens = (
                SentencePieceProcessor(model_proto=vocabulary.content),
                [],
            )
            self._library_ids = lambda texts: processor.encode(texts, num_threads=1)
        else:
            tokenizer = Tokenizer.from_buffer(vocabulary.content)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            special_tokens = [
                token.content for token in tokenizer.get_added_tokens_decoder().values()
            ]
            self._library_ids = lambda texts: [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
        self._joiner_ids = self._library_ids([PIECE_SEPARATOR])[0]
        self.splits, self._memo = True, ArrowCache(self._packed_ids)
        probe_text = PROBE_TEXT + "".join(
            f"a  {token}{token} b" for token in special_tokens
        )
        self.splits = (
            self.ids(pa.array([probe_text]))[0].tolist()
            == self._library_ids([probe_text])[0]
        )
        self._memo = ArrowCache(self._packed_ids)

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        pieces, text_offsets = self._pieces(texts)
        sizes = [
            pc.binary_length(ids).to_numpy()[indices]
            for ids, indices in self._encoded(pieces)
        ]
        return (
            np.diff(
                arrays.sizes_to_offsets(np.concatenate([*sizes, [0]]))[text_offsets]
            )
            // TOKEN_ID_DTYPE.itemsize
        )

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        pieces, text_offsets = self._pieces(texts)
        encoded = pa.chunked_array(
            [ids.take(indices) for ids, indices in self._encoded(pieces)],
            pa.large_binary(),
        )
        data, byte_offsets = arrays.flatten_text_bytes(encoded.combine_chunks())
        return (
            data.view(TOKEN_ID_DTYPE),
            byte_offsets[text_offsets] // TOKEN_ID_DTYPE.itemsize,
        )

    def _pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split the texts and return a flat array of pieces with the offsets that delimit each text."""
        data, byte_offsets = arrays.flatten_text_bytes(texts)
        is_split_point = np.zeros(len(data) + 1, bool)
        if self.splits:
            is_split_point[1:-1] = _find_safe_split_points(data)
        is_split_point[byte_offsets] = True
        split_points = np.flatnonzero(is_split_point)
        return arrays.to_binary_array(data, split_points), np.searchsorted(
            split_points, byte_offsets
        )

    def _encoded(self, pieces: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """For each size-limited batch, yield the packed IDs of its distinct pieces and each piece's index into them."""
        for batch_slice in arrays.slice_by_bytes(pieces, BATCH_BYTES):
            dict_encoded = pieces[batch_slice].dictionary_encode()
            yield self._memo.of(
                dict_encoded.dictionary
            ), dict_encoded.indices.to_numpy()

    def _packed_ids(self, pieces: list[bytes]) -> pa.Array:
        texts = [piece.decode(errors="replace") for piece in pieces]
        chunks = (
            texts[start : start + PIECES_PER_CHUNK]
            for start in range(0, len(texts), PIECES_PER_CHUNK)
        )
        return pa.array(
            [packed for chunk in chunks for packed in self._encode_new(chunk)],
            pa.large_binary(),
        )

    def _encode_new(self, texts: list[str]) -> list[bytes]:
        """Return the packed IDs of each text. Words are joined where possible, which halves their encoding time."""
        packed = {}
        if self.splits and len(self._joiner_ids) == 1:
            words = [
                text for text in texts if text[0] in " \n" and not text[-1].isspace()
            ]
            ids = np.array(
                self._library_ids([PIECE_SEPARATOR.join(words)])[0], TOKEN_ID_DTYPE
            )
            separator_indices = np.flatnonzero(ids == self._joiner_ids[0]).tolist()
            if len(separator_indices) == len(words) - 1:
                parts = (
                    ids[left + 1 : right].tobytes()
                    for left, right in pairwise([-1, *separator_indices, len(ids)])
                )
                packed = dict(zip(words, parts, strict=True))
        if remaining := [text for text in texts if text not in packed]:
            packed.update(
                zip(
                    remaining,
                    (
                        np.array(ids, TOKEN_ID_DTYPE).tobytes()
                        for ids in self._library_ids(remaining)
                    ),
                )
            )
        return [packed[text] for text in texts]


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask over `data[1:]` that is true where it is safe to split before the byte."""
    classes = BYTE_CLASSES[data]
    prev_classes = classes[:-1]
    is_safe = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        prev_classes != SPACE
    )
    multibyte_indices = np.flatnonzero(is_safe & (prev_classes == MULTIBYTE))
    is_safe[multibyte_indices] = ~np.isin(
        data[multibyte_indices - 1], WHITESPACE_PENULTIMATE_BYTES
    )
    return is_safe | ((classes[1:] == MARK) & (prev_classes == LETTER))
