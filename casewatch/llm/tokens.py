"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, islice, pairwise
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from casewatch.llm import corpus
from casewatch.llm.byte_words import to_list_array, from_list_array, split_on_spaces

TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECE_DDL = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_WORDS_PER_CALL = 256
_SEPARATOR = "\x01"


@dataclass(frozen=True)
class Vocabulary:
    """The driver-local path of a ``tokenizers`` file, and the end-of-document token id.

    Set ``by_word`` if the tokenizer discards whitespace and encodes each word independently of its
    context. Workers can then cache the ids of each word, which is several times faster.
    """

    path: str
    end_id: int
    by_word: bool = False


def tokenize(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 4096,
    cached_words: int = 1 << 21,
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. Only documents longer than ``capacity``
    tokens are split, into full pieces plus a remainder. A null or empty text produces just the
    end-of-document id. Every input row is treated as a document, including duplicates and rows with
    a null id. Other columns are dropped.

    ``cached_words`` limits the size of each worker's word cache and doesn't affect the result.
    """
    definition = Path(vocabulary.path).read_text(encoding="utf-8")
    corpus.require(
        {
            "a positive capacity": capacity > 0,
            "a tokenizer that drops white space": not vocabulary.by_word
            or _supports_word_encoding(definition),
        }
    )
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )
    schema = to_arrow_schema(StructType.fromDDL(_PIECE_DDL))
    end_token = np.array([vocabulary.end_id], TOKEN_ID_DTYPE)
    by_word = vocabulary.by_word

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # Workers keep their copy of a broadcast value, so later tasks reuse the word cache.
        worker_state = broadcast_state.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"], cached_words)
        encode = (
            worker_state["encoder"].by_word
            if by_word
            else worker_state["encoder"].whole
        )
        for batch in batches:
            ids, offsets = encode(batch["text"].to_pylist())
            rows = []
            for doc_id, (doc_start, doc_end) in zip(
                batch[0].to_pylist(), pairwise(offsets), strict=True
            ):
                doc_tokens = np.append(ids[doc_start:doc_end], end_token)
                for piece_index, start in enumerate(
                    range(0, len(doc_tokens), capacity)
                ):
                    piece_tokens = doc_tokens[start : start + capacity]
                    rows.append(
                        (
                            doc_id,
                            piece_index,
                            start,
                            len(piece_tokens),
                            piece_tokens.tobytes(),
                        )
                    )
            yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))

    texts = docs.select(
        F.col("doc_id").cast("bigint"), corpus.text_bytes().alias("text")
    )
    return corpus.map_partitions(texts, tokenize_partition, _PIECE_DDL)


class Encoder:
    """Encodes a batch of texts into a flat array of token ids and the offsets of each text."""

    def __init__(self, definition: str, cached_words: int):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._divider, _ = self._encode([_SEPARATOR])
        self._takes_letters = self._passes_letters_to_model()
        self._cached_words = cached_words
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def whole(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return self._encode([text.decode(errors="replace") for text in texts])

    def by_word(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words, text_offsets = split_on_spaces(
            [text.translate(_WHITESPACE_TO_SPACE) for text in texts]
        )
        if len(self._words) > self._cached_words:
            # Frequent words tend to appear early, so evict the newest entries.
            n_retained = self._cached_words // 2
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
        n_cached = len(self._words)
        dict_encoded = pc.dictionary_encode(pa.concat_arrays([self._words, words]))
        ids = pa.concat_arrays(
            [self._ids, self._encode_new(dict_encoded.dictionary[n_cached:])]
        )
        self._words, self._ids = dict_encoded.dictionary, ids
        ids, word_offsets = from_list_array(ids.take(dict_encoded.indices[n_cached:]))
        return ids, word_offsets[text_offsets]

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        """Encode words that aren't in the cache.

        Where the tokenizer allows it, words containing only a-z skip normalisation and
        pre-tokenization, which cost more than the model itself.
        """
        word_bytes = np.array(words.to_pylist(), object)
        use_fast_path = np.array(
            [word.isalpha() and word.islower() for word in word_bytes], bool
        )
        use_fast_path &= self._takes_letters
        model = self._tokenizer.model
        fast_path_ids = [
            [token.id for token in model.tokenize(word.decode())]
            for word in word_bytes[use_fast_path]
        ]
        remaining_words = (
            word.decode(errors="replace") for word in word_bytes[~use_fast_path]
        )
        word_batches = iter(lambda: list(islice(remaining_words, _WORDS_PER_CALL)), [])
        id_arrays = [
            pa.array(fast_path_ids, self._ids.type),
            *map(self._encode_words, word_batches),
        ]
        return pa.concat_arrays(id_arrays).take(
            np.argsort(np.argsort(~use_fast_path, kind="stable"))
        )

    def _passes_letters_to_model(self) -> bool:
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        model_ids = [
            token.id for token in self._tokenizer.model.tokenize(ascii_lowercase)
        ]
        pipeline_ids, _ = self._encode([ascii_lowercase])
        return model_ids == pipeline_ids.tolist() and not any(
            map(str.isalpha, added_tokens)
        )

    def _encode_words(self, words: Sequence[str]) -> pa.ListArray:
        """Encode words as one separator-delimited text, which is faster than a call per word.

        Falls back to a call per word if the separator isn't one token or a word contains its id.
        """
        ids, _ = self._encode([f" {_SEPARATOR} ".join([*words, ""])])
        word_ends = np.flatnonzero(np.isin(ids, self._divider))
        if len(self._divider) != 1 or len(word_ends) != len(words):
            return to_list_array(*self._encode(words))
        return to_list_array(
            np.delete(ids, word_ends),
            np.append(0, word_ends - np.arange(len(word_ends))),
        )

    def _encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        id_lists = [encode([text], add_special_tokens=False)[0].ids for text in texts]
        return np.fromiter(chain.from_iterable(id_lists), TOKEN_ID_DTYPE), np.cumsum(
            [0, *map(len, id_lists)]
        )


def _supports_word_encoding(definition: str) -> bool:
    encoder = Encoder(definition, 0)
    sample = [b" Two  words,\nand it's 1 more.\t"]
    return np.array_equal(encoder.by_word(sample)[0], encoder.whole(sample)[0])
