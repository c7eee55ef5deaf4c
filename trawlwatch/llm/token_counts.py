"""Count tokens with a persistent cache, so each text is encoded once per tokenizer version."""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from importlib.metadata import version
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, regexp_replace, sha2, trim, unhex
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from trawlwatch.llm.columns import row_key, sanitize_text
from trawlwatch.llm.sieve import bloom_prefilter
from trawlwatch.operators.skew import skew_join
from trawlwatch.runtime import add_library_to_worker_path
from trawlwatch.sources.folders import Folder
from trawlwatch.sources.scratch import materialize_with_count
from trawlwatch.sources.writing import save

CACHE_SCHEMA = "content_digest binary, n_tokens long"
LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
MAX_CACHED_WORDS = 2**19
MAX_CACHED_WORD_LENGTH = 64
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_SPACING_PROBE = " It's  12 34\tpast - - (noon) .\n\nÉté 你好 世界 ' s\r\n"


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a tokenizer file, held in memory so executors do not need a local copy.

    ``drops_whitespace`` declares that whitespace only separates tokens. Texts that differ only in
    whitespace then share a cache entry, and repeated words are encoded once.
    """

    library: str
    content: bytes = field(repr=False)
    drops_whitespace: bool = False

    @classmethod
    def load(cls, path: str, drops_whitespace: bool = False) -> "TokenizerFile":
        """Read a ``tokenizers`` .json file or a ``sentencepiece`` .model file."""
        file = Path(path)
        if file.suffix not in LIBRARIES:
            raise ValueError(
                f"a tokenizer file ends in one of {list(LIBRARIES)}, unlike {path}"
            )
        tokenizer = cls(LIBRARIES[file.suffix], file.read_bytes(), drops_whitespace)
        if drops_whitespace:
            encode = tokenizer.encoder()
            per_word_tokens = [
                token for word in _SPACING_PROBE.split() for token in encode(word)
            ]
            if encode(_SPACING_PROBE) != per_word_tokens:
                raise ValueError(f"the tokens of {path} depend on white space")
        return tokenizer

    @property
    def version_digest(self) -> str:
        """Hash of the file contents, library version and normalisation setting."""
        version_header = (
            f"{self.library} {version(self.library)} {self.drops_whitespace}\n"
        )
        return hashlib.sha256(version_header.encode() + self.content).hexdigest()

    def normalised(self, text: Column) -> Column:
        """Normalise whitespace when doing so cannot change the tokens."""
        if self.drops_whitespace:
            return trim(regexp_replace(text, _IRREGULAR_WHITESPACE, " "))
        return text

    def encoder(self) -> Callable[[str], list[int]]:
        """Return a function that encodes text without truncation, padding or added special tokens."""
        if self.library == "sentencepiece":
            return SentencePieceProcessor(model_proto=self.content).encode
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def count_tokens(
    documents: DataFrame, tokenizer: TokenizerFile, cache_path: str
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each input row.

    Cache misses are deduplicated by content, encoded and appended to the cache at ``cache_path``
    before this returns. With a warm cache, no text is shuffled or encoded. When most texts are
    cached, a Bloom filter keeps them out of the shuffle. Concurrent runs may append duplicate
    entries, which is harmless. Null texts are treated as empty, duplicate rows are preserved,
    other columns are ignored, and empty input produces empty output.
    """
    spark = documents.sparkSession
    cache = Folder(spark, cache_path) / f"tokenizer_digest={tokenizer.version_digest}"
    cache.create()

    def read_cache() -> DataFrame:
        return spark.read.schema(CACHE_SCHEMA).parquet(cache.path)

    content = tokenizer.normalised(sanitize_text())
    doc_digests, row_count = materialize_with_count(
        documents.select(
            "doc_id",
            row_key().alias("row_key"),
            octet_length(sanitize_text()).cast("long").alias("n_bytes"),
            unhex(sha2(content, 256)).alias("content_digest"),
        )
    )
    cache_misses, miss_count = materialize_with_count(
        doc_digests.groupBy("content_digest")
        .agg(F.min("row_key").alias("row_key"))
        .join(read_cache(), "content_digest", "left_anti")
    )
    if miss_count:
        texts = documents.select(row_key().alias("row_key"), content.alias("content"))
        if 2 * miss_count < row_count:
            texts = bloom_prefilter(texts, cache_misses, "row_key")
        uncached_texts = texts.join(cache_misses, "row_key").dropDuplicates(["row_key"])
        save(
            _compute_token_counts(uncached_texts.drop("row_key"), tokenizer),
            cache.path,
            mode="append",
        )
    counts = (
        read_cache().groupBy("content_digest").agg(F.min("n_tokens").alias("n_tokens"))
    )
    return skew_join(doc_digests, counts, ["content_digest"]).select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _compute_token_counts(texts: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    add_library_to_worker_path(texts.sparkSession)
    broadcast_tokenizer = texts.sparkSession.sparkContext.broadcast(tokenizer)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _get_token_counter(broadcast_tokenizer.value)
        for batch in batches:
            counts = pa.array(
                (count(text.as_py()) for text in batch["content"]), pa.int64()
            )
            yield pa.record_batch(
                {"content_digest": batch["content_digest"], "n_tokens": counts}
            )

    return texts.mapInArrow(count_partition, CACHE_SCHEMA)


class _WordTokenCountCache(dict):
    """Memoizes token counts per word. The cache is cleared when it reaches capacity."""

    def __init__(self, encode: Callable[[str], list[int]]):
        self.encode = encode

    def __missing__(self, word: str) -> int:
        count = len(self.encode(word))
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = count
        return count


@lru_cache(maxsize=1)
def _get_token_counter(tokenizer: TokenizerFile) -> Callable[[str], int]:
    """Return a token counter for normalised text, cached per worker for reuse across tasks."""
    encode = tokenizer.encoder()
    if not tokenizer.drops_whitespace:
        return lambda text: len(encode(text))
    word_cache = _WordTokenCountCache(encode)
    return lambda text: sum(map(word_cache.__getitem__, text.split(" ")))
