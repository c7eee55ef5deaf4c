import base64
import sys
from collections import Counter
from hashlib import sha256
from itertools import pairwise, product
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import rows
from tests.llm.corpus import make_dataframe, get_executed_plan, read_stored_rows
from trawlwatch.llm import byte_bpe, queries
from trawlwatch.llm.batches import flatten_bytes, iter_text_slices
from trawlwatch.llm.byte_bpe import Codec, decode_ids, encode_texts
from trawlwatch.llm.pretokenize import Splitter
from trawlwatch.llm.settings import ENCODING_RANKS, tokenizer_path

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def ranks_file() -> bytes:
    return Path(tokenizer_path(ENCODING_RANKS)).read_bytes()


@pytest.fixture(scope="module")
def library(ranks_file) -> tiktoken.Encoding:
    lines = map(bytes.split, ranks_file.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec(ranks_file) -> Codec:
    return Codec(ranks_file)


def test_query_matches_tiktoken_and_round_trips(spark, any_corpus, library):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = library.encode_ordinary(text)
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *digests

    result = queries.byte_bpe_round_trip(spark, any_corpus)
    assert "Exchange" not in get_executed_plan(result)
    expected = Counter(
        build_expected_row(doc_id, text or "")
        for doc_id, text, _ in read_stored_rows(any_corpus)
    )
    assert Counter(rows(result)) == expected


def test_pretokenizer_matches_regex_on_all_short_texts():
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("'srl e\n1é!", repeat=length)
    ]
    data, text_bounds = flatten_bytes(pa.array(texts))
    buffer = data.tobytes()
    bounds = Splitter().piece_bounds(data, text_bounds).tolist()
    find_pieces = regex.compile(PATTERN).findall
    expected = [piece.encode() for text in texts for piece in find_pieces(text)]
    assert [buffer[start:end] for start, end in pairwise(bounds)] == expected


def test_code_point_classification_matches_tiktoken(codec, library):
    code_points = [*range(0xD800), *range(0xE000, 0x34000), sys.maxunicode]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    ids, _ = codec.encode(pa.array([text]))
    assert ids.values.to_numpy().tolist() == library.encode_ordinary(text)


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.text() | st.text("'stmdrevl \t\n\u00a0\x1c1²!你😀")))
def test_arbitrary_texts_round_trip(codec, library, texts):
    ids, _ = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_offsets_map_tokens_to_source_bytes(codec, library):
    texts = ["skipped", "Héllo  wörld 😀", "", "they're 42"]
    ids, offsets = codec.encode(pa.array(texts)[1:])
    for text, tokens, starts in zip(texts[1:], ids.to_pylist(), offsets.to_pylist()):
        spans = [text.encode()[start:end] for start, end in pairwise([*starts, None])]
        assert spans == library.decode_tokens_bytes(tokens)


def test_full_cache_resets_without_changing_ids(ranks_file, library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "CACHED_PIECES", 3)
    codec = Codec(ranks_file)
    text = "one two three four five six seven one two"
    assert codec.encode(pa.array([text]))[0].to_pylist() == [
        library.encode_ordinary(text)
    ]
    assert len(codec.merged) <= 3


def test_stored_ids_decode_without_offsets(spark):
    ranks_path = tokenizer_path(ENCODING_RANKS)
    encoded = encode_texts(
        make_dataframe(spark, [(1, "grüße 😀"), (2, None)]), ranks_path
    ).drop("offsets")
    decoded = decode_ids(encoded.union(spark.sql("SELECT 3, NULL")), ranks_path).drop(
        "ids"
    )
    assert rows(decoded) == [(1, "grüße 😀".encode()), (2, b""), (3, b"")]


def test_decode_raises_on_out_of_vocabulary_id(codec):
    with pytest.raises(IndexError):
        codec.decode(pa.array([[10**6]], pa.list_(pa.int32())))


def test_text_slices_split_by_size_budget_and_cover_each_row_once():
    texts = pa.array(["", "abc", "x" * 20, "", "ab", "cd"])
    assert list(iter_text_slices(texts, 5)) == [slice(0, 3), slice(3, 5), slice(5, 6)]
