"""Encode and decode a corpus with a byte-level BPE vocabulary. Neither operation requires a shuffle."""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from cohortline.llm.arrays import from_binary_array
from cohortline.llm.bpe import Transducer, Vocabulary
from cohortline.llm.corpus import Corpus
from cohortline.llm.pieces import SPLIT_PATTERN, StandardSplitter, split_by_pattern
from cohortline.llm.tasks import Columns, make_text_udf
from cohortline.llm.utf8 import StreamDecoder
from cohortline.operators.batches import register_pickle_by_value
from cohortline.sources.filesystem import read_bytes

register_pickle_by_value(__name__)

TOKENS_PER_FEED = 1 << 16

_parse_vocabulary_cached = lru_cache(maxsize=2)(Vocabulary.parse)


def load_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Read a ``.tiktoken`` rank file. The result is serialized with tasks, so executors need no access to ``path``."""
    return _parse_vocabulary_cached(read_bytes(spark, path))


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each full text into ``token_ids``, without special tokens. ``pattern`` must have no capturing groups.

    With ``round_trip``, the ids are decoded into ``decoded`` in the same pass. Null or empty text produces no tokens.
    Rows are encoded independently, regardless of their id.
    """
    corpus = Corpus(docs)
    output_types = {
        "token_ids": "ARRAY<INT>",
        **({"decoded": "STRING"} if round_trip else {}),
    }
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in output_types.items()
    )
    encoded = make_text_udf(_BlockEncoder(vocabulary, pattern, round_trip), schema)(
        corpus.body
    )
    return corpus.result(
        corpus.rows.withColumn("out", encoded),
        **{name: col("out")[name] for name in output_types},
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column. A null array decodes to an empty string.

    Null ids, unknown ids and invalid UTF-8 sequences become replacement characters.
    """
    tokens = vocabulary.tokens

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = StreamDecoder(tokens)
        for batch in batches:
            rows = (
                row.values.fill_null(-1).to_numpy() if row.is_valid else []
                for row in batch
            )
            yield pa.array(
                [_decode_tokens(decoder, token_ids) for token_ids in rows], pa.string()
            )

    return encoded.withColumn(
        "decoded",
        arrow_udf(decode_batches, "string")(col("token_ids").cast("array<long>")),
    )


class _BlockEncoder:
    """Encodes a task's blocks, processing each distinct pre-token once per block. Components are built lazily."""

    def __init__(self, vocabulary: Vocabulary, pattern: str, round_trip: bool):
        self._vocabulary = vocabulary
        self._pattern = pattern
        self._round_trip = round_trip

    @cached_property
    def _split(self) -> Callable[[Sequence[bytes]], pa.LargeListArray]:
        is_standard = self._pattern == SPLIT_PATTERN
        return (
            StandardSplitter()
            if is_standard
            else partial(split_by_pattern, pattern=self._pattern)
        )

    @cached_property
    def _transducer(self) -> Transducer:
        return Transducer(self._vocabulary)

    @cached_property
    def _decoder(self) -> StreamDecoder:
        return StreamDecoder(self._vocabulary.tokens)

    def __call__(self, bodies: Sequence[bytes]) -> Columns:
        pretokens = self._split(bodies)
        dict_encoded = pretokens.values.dictionary_encode()
        packed_ids, offsets = from_binary_array(
            self._transducer.encode(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        token_ids = np.frombuffer(packed_ids, np.int32)
        text_offsets = offsets[pretokens.offsets.to_numpy()] // token_ids.itemsize
        columns = [pa.ListArray.from_arrays(text_offsets, token_ids)]
        if self._round_trip:
            columns.append(
                [
                    _decode_tokens(self._decoder, row)
                    for row in np.split(token_ids, text_offsets[1:-1])
                ]
            )
        return columns


def _decode_tokens(decoder: StreamDecoder, token_ids: Sequence[int]) -> str:
    starts = range(0, len(token_ids), TOKENS_PER_FEED)
    return (
        "".join(
            [
                decoder.feed(token_ids[start : start + TOKENS_PER_FEED])
                for start in starts
            ]
        )
        + decoder.finish()
    )
