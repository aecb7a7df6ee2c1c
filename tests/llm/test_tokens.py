"""Token IDs match the `tokenizers` library and round-trip through Simple-8b and token files."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from cellcast.llm import simple8b, tokens
from cellcast.llm.token_files import Segment, read_token_files, write_token_files
from cellcast.llm.tokens import ID_TYPE, DocumentEncoder, Vocabulary
from tests.llm.builders import EDGE_CASE_TEXTS, documents, make_prose

TEXT_FRAGMENTS = [
    *"ab ,.!'\n\t1é<Σ",
    "  ",
    "'s",
    " the",
    "\xa0",
    " ",
    "́",
    "<|endoftext|>",
    "東",
]


def encode_texts(encoder, texts):
    batches = encoder.encode(pa.array(texts, pa.string()))
    return [
        doc_tokens.tolist()
        for _, ids, offsets in batches
        for doc_tokens in np.split(ids, offsets[1:-1])
    ]


def reference_token_ids(tokenizer, text, end_id):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def coders(request):
    vocabulary = Vocabulary.load(request.param, end_id=1)
    return DocumentEncoder(vocabulary), Tokenizer.from_str(vocabulary.definition)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), max_size=5
    )
)
def test_fragment_encoding_matches_reference_tokenizer(coders, texts):
    encoder, tokenizer = coders
    assert encode_texts(encoder, texts) == [
        reference_token_ids(tokenizer, text, 1) for text in texts
    ]


def test_cache_eviction_preserves_token_ids(coders, monkeypatch):
    monkeypatch.setattr(tokens, "_SLICE_BYTES", 500)
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_BYTES", 1000)
    encoder, tokenizer = coders
    texts = [make_prose(60, seed % 7) for seed in range(30)]
    assert encode_texts(encoder, texts) == [
        reference_token_ids(tokenizer, text, 1) for text in texts
    ]


def test_late_frequent_word_is_cached_and_encoded_once(monkeypatch):
    monkeypatch.setattr(tokens, "_SLICE_BYTES", 1)
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_BYTES", 2000)
    encoder = DocumentEncoder(Vocabulary.load("byte_bpe_50k.json", end_id=1))
    cache_misses = []

    def encode_spy(fragments, encode=encoder._encode_fragments):
        cache_misses.extend(fragments.to_pylist())
        return encode(fragments)

    monkeypatch.setattr(encoder, "_encode_fragments", encode_spy)
    encode_texts(encoder, [f"rare{i}" + " frequent" * (i > 150) for i in range(500)])
    assert len(encoder._known) < 200
    assert cache_misses.count(b" frequent") == 1


def test_texts_are_not_split_for_multiword_tokenizer():
    tokenizer = Tokenizer(
        models.WordLevel({"?": 0, "new york": 1, "new": 2}, unk_token="?")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Split("\n", "removed")
    encoder = DocumentEncoder(Vocabulary(tokenizer.to_str(), end_id=9))
    assert encode_texts(encoder, ["new york\nnew", " new york"]) == [[1, 2, 9], [0, 9]]


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(1, 700)), max_size=6),
    st.randoms(),
)
def test_simple8b_round_trips_full_arrays_and_slices(runs, rng):
    values = np.array([rng.getrandbits(bits) for bits, _ in runs], np.uint32)
    values = np.repeat(values, [count for _, count in runs])
    values >>= (np.arange(len(values)) % 3).astype(np.uint32)
    encoded = simple8b.encode(values)
    assert simple8b.decode(encoded).tolist() == values.tolist()
    start, stop = sorted(rng.randint(0, len(values)) for _ in range(2))
    assert simple8b.decode(encoded, start, stop).tolist() == values[start:stop].tolist()


def test_simple8b_packs_words_greedily():
    rng = np.random.default_rng(0)
    widths = np.repeat(rng.integers(0, 17, 16), 64)
    encoded = simple8b.encode(values := rng.integers(0, 1 << widths))
    remaining, expected = np.minimum(values, encoded.marker).tolist(), []
    layouts = list(
        enumerate(
            zip(
                simple8b.SELECTOR_COUNTS.tolist(),
                simple8b.SELECTOR_BIT_WIDTHS.tolist(),
                strict=True,
            )
        )
    )
    while remaining:
        for selector, (count, width) in layouts:
            if count <= len(remaining) and max(remaining[:count]) < 1 << width:
                slots = (
                    value << i * width for i, value in enumerate(remaining[:count])
                )
                expected.append(selector << 60 | sum(slots))
                remaining = remaining[count:]
                break
    assert encoded.words.tolist() == expected


def test_rare_large_values_are_escaped():
    values = np.arange(4096, dtype=np.uint32) % 7
    values[::40] = 2**32 - 1
    encoded = simple8b.encode(values)
    assert len(encoded.escapes) == len(values[::40])
    assert encoded.words.nbytes + encoded.escapes.nbytes < 0.55 * len(values)
    assert (simple8b.decode(encoded) == values).all()


def test_segment_supports_random_access_and_detects_corruption():
    ids = np.arange(5000, dtype=np.uint32)
    segment = Segment(
        pa.array([None, -4, 7]), np.array([0, 1, 3000, 5000]), simple8b.encode(ids)
    )
    payload = segment.to_bytes()
    assert Segment.from_bytes(payload).doc_ids.to_pylist() == [None, -4, 7]
    assert Segment.from_bytes(payload).document(2).tolist() == list(range(3000, 5000))
    for corrupted in (
        payload[:-8],
        payload[:200] + bytes([payload[200] ^ 1]) + payload[201:],
        b"",
    ):
        with pytest.raises(ValueError, match="damaged"):
            Segment.from_bytes(corrupted)


def test_token_files_store_all_rows_in_doc_id_order(spark, tmp_path):
    vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=0)
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    texts = [
        *EDGE_CASE_TEXTS,
        make_prose(30_000, 0),
        *(make_prose(20, seed) for seed in range(40)),
    ]
    rows = [(None, "no id"), (-5, "twice"), (-5, "twice"), *enumerate(texts)]
    output_dir = str(tmp_path / "token files")
    write_token_files(documents(spark, rows[::-1]), output_dir, vocabulary)

    start, expected = 0, []
    for doc_id, text in rows:
        ids = reference_token_ids(tokenizer, text, 0)
        expected.append((doc_id, start, len(ids), np.array(ids, ID_TYPE).tobytes()))
        start += len(ids)
    assert (
        sorted(read_token_files(spark, output_dir).collect(), key=lambda row: row.start)
        == expected
    )
    assert len(list(tmp_path.glob("*/*.s8b"))) > 1
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), output_dir, vocabulary)


def test_empty_input_writes_empty_corpus(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), Vocabulary.load("byte_bpe_50k.json", 0)
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
