"""Production settings shared by the corpus queries and the corpus pipeline."""

import os

from pyspark.sql import Column
from pyspark.sql.functions import col, crc32

from trawlwatch.llm.mixing import MixConfig

COUNTING_TOKENIZER = "word_bpe_49k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 2_048
TRAINING_MIX = MixConfig(weights=(3, 1, 2), size_share=1.5, max_passes=2)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out for classifier evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0
