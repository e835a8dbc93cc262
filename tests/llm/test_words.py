import string
import sys
from functools import cache
from itertools import islice, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from feedmend.llm import piece_memory, tokens
from feedmend.llm.corpus import text_chunks, select_texts
from feedmend.llm.words import Words
from tests.llm.corpora import (
    edge_case_rows,
    load_reference_tokenizer,
    generate_text,
    split,
    token_ids,
)

CHARACTERS = "ab Z09'.,\n\t\r\x0b\x1c\x00é×ß日😀\u00a0\u0085\u2003\u3000\u0301"
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from([*CHARACTERS, "  ", "'s", "'ll", "longer-word"])
).map("".join)


@cache
def load_encoder(name: str) -> tokens.Encoder:
    return tokens.Encoder(load_reference_tokenizer(name).to_str())


@settings(deadline=None, database=None)
@given(st.lists(EDGE_CASE_TEXTS, max_size=6))
def test_word_splitting_matches_reference_regex(texts):
    actual = Words(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in split(text)]
    assert [
        bytes(actual.data[start:end]).decode()
        for start, end in zip(actual.starts, actual.ends)
    ] == expected
    assert actual.counts.tolist() == [len(split(text)) for text in texts]
    assert actual.char_lengths.tolist() == list(map(len, expected))
    for word_keys in (actual.ids, actual.hashes):
        assert (
            len(set(zip(expected, word_keys)))
            == len(set(expected))
            == len(set(word_keys))
        )


def test_word_hash_depends_on_every_byte():
    words = [
        "a" * pos + "b" + "a" * (size - pos - 1)
        for size in range(1, 45)
        for pos in range(size)
    ]
    assert len(set(Words(pa.array(words)).hashes)) == len(words)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(EDGE_CASE_TEXTS, max_size=5))
def test_encoding_matches_full_text_tokenization(name, texts):
    ids, offsets = load_encoder(name).encode(pa.array(texts, pa.string()), end_id=7)
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        token_ids(t, 7, name) for t in texts
    ]


def test_special_token_encodes_to_its_id_unless_escaped():
    texts = pa.array(["a", "a <|endoftext|> b", "b"])
    tokenizer_json = load_reference_tokenizer().to_str()
    ids, offsets = tokens.Encoder(tokenizer_json).encode(texts, 1)
    assert (
        offsets.tolist() == [0, 2, 7, 9]
        and load_reference_tokenizer().token_to_id("<|endoftext|>") in ids
    )
    assert tokens.Encoder(tokenizer_json, escape_special=True).encode(texts, 1)[
        1
    ].tolist() == [0, 2, 12, 14]


def test_encoding_is_correct_when_piece_cache_is_full(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_PIECES", 50)
    for text in [
        generate_text(1, 200),
        generate_text(2, 200),
        generate_text(1, 200),
        *(text or "" for _, text in edge_case_rows()),
    ]:
        assert load_encoder("byte_bpe_50k.json").encode(pa.array([text]), 1)[
            0
        ].tolist() == token_ids(text, 1)


def test_large_vocabulary_is_cached_without_per_word_objects(monkeypatch):
    words = map("".join, product(string.ascii_letters, repeat=4))
    batches = [pa.array([" ".join(islice(words, 100_000))]) for _ in range(8)]
    encoder = tokens.Encoder(load_reference_tokenizer().to_str())
    allocated_before = sys.getallocatedblocks()
    expected = [encoder.encode(batch, 1)[0] for batch in batches]
    assert sys.getallocatedblocks() - allocated_before < 10_000
    cache_misses, original = [], tokens._ids_of
    monkeypatch.setattr(
        tokens,
        "_ids_of",
        lambda model, pieces: cache_misses.extend(pieces) or original(model, pieces),
    )
    assert all(
        np.array_equal(encoder.encode(batch, 1)[0], ids)
        for batch, ids in zip(batches, expected)
    )
    assert not cache_misses


@pytest.mark.parametrize(
    "name, value",
    [
        ("_hashes_of", lambda pieces: np.zeros(len(pieces), np.uint64)),
        ("_PIECE_BYTES", 300),
        ("_ID_BYTES", 300),
    ],
)
def test_encoding_is_correct_with_hash_collisions_or_full_cache_buffers(
    monkeypatch, name, value
):
    monkeypatch.setattr(piece_memory, name, value)
    encoder = tokens.Encoder(load_reference_tokenizer().to_str())
    for text in [generate_text(seed % 5, 10 + 20 * (seed % 4)) for seed in range(30)]:
        assert encoder.encode(pa.array([text]), 1)[0].tolist() == token_ids(text, 1)


def test_unicode_and_newline_splitting_matches_reference_tokenizer():
    texts = [f"a{c}s {c}{c} the{c}\n{c}\n\n{c} \n{c}" for c in map(chr, range(0x900))]
    ids, offsets = load_encoder("byte_bpe_50k.json").encode(pa.array(texts), 1)
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        token_ids(text, 1) for text in texts
    ]


@pytest.mark.parametrize("merges, whole_words", [([("a", "Ā")], []), ([], ["Ġab"])])
def test_encoding_matches_tokenizers_with_null_byte_merges_or_whole_word_lookup(
    merges, whole_words
):
    vocab_tokens = [
        *pre_tokenizers.ByteLevel.alphabet(),
        *map("".join, merges),
        *whole_words,
    ]
    vocabulary = {token: token_id for token_id, token in enumerate(vocab_tokens)}
    tokenizer = Tokenizer(
        models.BPE(vocabulary, merges, ignore_merges=bool(whole_words))
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    ids, _ = tokens.Encoder(tokenizer.to_str()).encode(pa.array(["a ab ba"]), 1)
    assert ids.tolist() == [*tokenizer.encode("a ab ba").ids, 1]


def test_chunks_are_size_bounded_and_independent_of_batch_size():
    batch = pa.record_batch(
        {"text": [generate_text(seed, seed % 40) for seed in range(200)]}
    )
    results = [
        [
            chunk["text"].to_pylist()
            for chunk in text_chunks(
                (batch[i : i + size] for i in range(0, 200, size)), 999
            )
        ]
        for size in (1, 7, 200)
    ]
    assert results[0] == results[1] == results[2]
    assert sum(results[0], []) == batch["text"].to_pylist()
    assert max(len("".join(chunk).encode()) for chunk in results[0]) <= 999


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # The text is intentionally invalid UTF-8.
    malformed_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert select_texts(malformed_df).toArrow()["text"].to_pylist() == ["a\ufffdb"]
