"""Byte-level BPE encoding and decoding, with a precomputed lexicon of frequent words.

Spark counts the words in the corpus. The most frequent are compiled with their token ids into a
minimal finite-state transducer, which each executor fetches once and memory-maps. Other words fall
back to exact BPE merging, so the lexicon affects only speed, never the token ids.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.llm.arrays import ListBuilder, flatten_list_array
from pagetide.llm.documents import sanitize_text
from pagetide.llm.merges import Vocabulary
from pagetide.llm.pieces import split_into_pieces, encode_by_pieces, read_tokenizer
from pagetide.llm.transducer import Transducer
from pagetide.llm.workers import make_arrow_udf, prepare_workers
from pagetide.runtime import checkpoint_folder
from pagetide.sources.files import Folder

LEXICON_WORDS = 65_536
_MAX_WORD_BYTES = 48
_MAX_PENDING_COUNTS = 1_000_000


@dataclass(frozen=True)
class BpeCodec:
    """Column functions that convert between text and token ids, matching the `tokenizers` library.

    Texts and words are never truncated. Rows are processed independently, so duplicate rows, null
    ids and extra columns of any name have no effect, and empty input produces empty output.
    """

    spark: SparkSession
    vocabulary: Broadcast
    lexicon_file: str

    @classmethod
    def compile(
        cls,
        docs: DataFrame,
        tokenizer: str | None = None,
        lexicon_words: int = LEXICON_WORDS,
    ) -> "BpeCodec":
        """Build a codec from a tokenizer file and up to `lexicon_words` frequent words in `docs`.

        Frequency ties are broken by byte order. An empty corpus produces an empty lexicon.
        """
        spark = docs.sparkSession
        prepare_workers(spark)
        vocabulary = Vocabulary(read_tokenizer(tokenizer))
        broadcast_vocabulary = spark.sparkContext.broadcast(vocabulary)
        top_words = (
            _word_counts(docs).orderBy(F.desc("uses"), "word").limit(lexicon_words)
        )
        words = top_words.toArrow()["word"].combine_chunks()
        ids = map(tuple, vocabulary.encode_pieces(words).to_pylist())
        lexicon = Transducer.compile(
            dict(zip(words.cast(pa.binary()).to_pylist(), ids))
        )
        return cls(
            spark, broadcast_vocabulary, _distribute_file(spark, lexicon.to_bytes())
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, adding no special tokens. Null or empty text yields no ids."""
        vocabulary = self.vocabulary
        lexicon_file = self.lexicon_file

        def encode_pieces(pieces: pa.StringArray) -> pa.ListArray:
            builder = ListBuilder(len(pieces))
            lexicon = Transducer.map_file(SparkFiles.get(lexicon_file))
            miss_indices = np.flatnonzero(~lexicon.look_up(pieces, builder))
            ids, offsets = flatten_list_array(
                vocabulary.value.encode_pieces(pieces.take(miss_indices))
            )
            builder.extend(miss_indices, np.diff(offsets), ids)
            return builder.build()

        def encode_texts(texts: pa.Array) -> pa.ListArray:
            return encode_by_pieces(texts, encode_pieces)

        # Mark as nondeterministic, or Spark re-encodes for every Python UDF that consumes the ids.
        encode_udf = make_arrow_udf(
            self.spark, encode_texts, "array<int>"
        ).asNondeterministic()
        return encode_udf(sanitize_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, including special tokens. Null decodes to an empty string."""
        vocabulary = self.vocabulary
        return make_arrow_udf(
            self.spark, lambda ids: vocabulary.value.decode(ids), "string"
        )(ids)


def _word_counts(docs: DataFrame) -> DataFrame:
    """Count the `uses` of each `word` that is short enough for the lexicon and occurs repeatedly."""
    counts = docs.select(sanitize_text()).mapInArrow(
        _count_words, "word string, uses bigint"
    )
    return (
        counts.groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .filter(F.col("uses") > 1)
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words, pre-aggregating across batches on the worker."""
    pending: list[pa.StructArray] = []
    for batch in batches:
        pending.append(split_into_pieces(batch[0])[0].value_counts())
        if sum(map(len, pending)) >= _MAX_PENDING_COUNTS:
            yield _merge_counts(pending)
            pending = []
    if pending:
        yield _merge_counts(pending)


def _merge_counts(partial_counts: list[pa.StructArray]) -> pa.RecordBatch:
    words, counts = pa.concat_arrays(partial_counts).flatten()
    encoded = words.dictionary_encode()
    totals = np.bincount(encoded.indices.to_numpy(), counts.to_numpy()).astype(np.int64)
    is_short = pc.less_equal(pc.binary_length(encoded.dictionary), _MAX_WORD_BYTES)
    return pa.record_batch({"word": encoded.dictionary, "uses": totals}).filter(
        is_short
    )


def _distribute_file(spark: SparkSession, content: bytes) -> str:
    """Distribute a file to current and future executors via shared storage and return its name."""
    name = f"lexicon-{hashlib.sha256(content).hexdigest()[:24]}.fst"
    folder = Folder(spark, checkpoint_folder(spark))
    if not folder.exists(name):
        folder.create_file(name, content)
        spark.sparkContext.addFile(folder / name)
    return name
