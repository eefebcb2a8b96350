"""Tests for token counts against the ``tokenizers`` library and packed sequences against their source documents."""

import math
import os
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations, permutations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, lit, shiftright
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from fairway.llm import tokens
from fairway.llm.tokens import count_tokens, pack_documents, pack_lengths
from tests.support import assert_same_rows, records

TEXTS_SCHEMA = "doc_id long, text string"


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def build_unigram_tokenizer(vocabulary, byte_fallback):
    fallback_pieces = [
        ("<unk>", 0.0),
        *((f"<0x{byte:02X}>", 0.0) for byte in range(256)),
    ]
    tokenizer = Tokenizer(
        models.Unigram([*fallback_pieces, *vocabulary.items()], 0, byte_fallback)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return tokenizer


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_counts_match_library_with_tied_scores_and_unknown_characters(
    spark, chance, tmp_path, byte_fallback
):
    pieces = [
        "▁",
        "a",
        "b",
        *(
            "".join(chance.choices("▁aabbcé", k=chance.randint(2, 4)))
            for _ in range(80)
        ),
    ]
    tokenizer = build_unigram_tokenizer(
        {piece: -float(len(piece) + chance.randrange(2)) for piece in pieces},
        byte_fallback,
    )
    tokenizer.save(f"{tmp_path}/unigram.json")
    texts = [
        "".join(chance.choices("aaaabbbbcé🚢 ▁\n", k=chance.randrange(30)))
        for _ in range(2_000)
    ]
    spark.createDataFrame(enumerate(texts), TEXTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    counts = tokens.token_counts(spark, str(tmp_path), f"{tmp_path}/unigram.json")

    assert_same_rows(counts, enumerate(len(tokenizer.encode(text)) for text in texts))


def test_counts_match_library_for_edge_case_rows(odd_documents, odd_rows, no_documents):
    model = sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path("piece_bpe_32k.model")
    )
    vocabulary = {
        model.id_to_piece(piece_id): -math.log(piece_id)
        for piece_id in range(259, len(model))
    }
    tokenizer = build_unigram_tokenizer(vocabulary, byte_fallback=True)

    counts = count_tokens(odd_documents, vocabulary, byte_fallback=True)

    assert_same_rows(
        counts,
        ((row.doc_id, len(tokenizer.encode(row.text or ""))) for row in odd_rows),
    )
    assert count_tokens(no_documents, vocabulary).isEmpty()


def build_sentencepiece_model(byte_fallback, algorithm=tokens.UNIGRAM, more_pieces=()):
    """Serialize a SentencePiece model with the public vocabulary, synthetic scores and default normalization."""

    def encode_field(number, payload):
        return bytes([8 * number + 2, len(payload)]) + payload

    base_model = sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path("piece_bpe_32k.model")
    )
    pieces = [
        ("<unk>", 0, 2),
        *((f"<0x{byte:02X}>", 0, tokens.BYTE) for byte in range(256 * byte_fallback)),
    ]
    pieces += [
        (base_model.id_to_piece(i), -round(math.log(i), 1), tokens.NORMAL)
        for i in range(259, 30_000)
    ]
    pieces += more_pieces
    normalizer = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    serialized = (
        encode_field(1, text.encode()) + struct.pack("<BfBB", 21, score, 24, kind)
        for text, score, kind in pieces
    )
    trainer_spec = encode_field(2, bytes([24, algorithm, 0x98, 2, byte_fallback]))
    return (
        b"".join(encode_field(1, piece) for piece in serialized)
        + normalizer.serialized_model_proto()
        + trainer_spec
    )


@pytest.mark.parametrize("kind", ["model", "model with byte fallback", "json"])
def test_counts_use_normalizer_and_pre_tokenizer_from_file(
    spark, sample_root, odd_rows, tmp_path, kind
):
    path = tmp_path / f"unigram.{kind.split()[0]}"
    if kind == "json":
        tokenizer = build_unigram_tokenizer(
            {"▁": -2.0, "e": -3.0, "▁the": -1.0, "n": -3.0, "en": -4.0},
            byte_fallback=True,
        )
        tokenizer.normalizer = normalizers.Sequence(
            [normalizers.NFKD(), normalizers.Lowercase()]
        )
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.Whitespace(), pre_tokenizers.Metaspace()]
        )
        tokenizer.save(str(path))
    else:
        path.write_bytes(build_sentencepiece_model(byte_fallback=kind != "model"))
        tokenizer = sentencepiece.SentencePieceProcessor(model_file=str(path))
    texts = [
        row["text"]
        for row in records(
            spark.read.parquet(f"{sample_root}/sf0.001/documents.parquet")
        )
    ]
    texts += [" ".join(texts * 2), *(row.text for row in odd_rows)]
    spark.createDataFrame(enumerate(texts), TEXTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    counts = tokens.token_counts(spark, str(tmp_path), str(path))

    assert_same_rows(
        counts, enumerate(len(tokenizer.encode(text or "")) for text in texts)
    )


def test_rejects_unsupported_tokenizers(spark, sample_dir, tmp_path):
    (tmp_path / "words.model").write_bytes(
        build_sentencepiece_model(False, algorithm=3)
    )
    (tmp_path / "own.model").write_bytes(
        build_sentencepiece_model(
            False, more_pieces=[("<sep>", 0, tokens.USER_DEFINED)]
        )
    )
    tokenizer = build_unigram_tokenizer({"a": -1.0}, byte_fallback=False)
    tokenizer.add_tokens(["ab"])
    tokenizer.save(f"{tmp_path}/added.json")

    for path in [*tmp_path.iterdir(), get_tokenizer_path("byte_bpe_50k.json")]:
        with pytest.raises(ValueError, match="unigram model|no scores"):
            tokens.token_counts(spark, sample_dir, str(path))


def test_token_count_cache_is_bounded_and_skips_long_words(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 2)
    counts = tokens.TokenCountCache(len)

    assert [counts[word] for word in ("a", "bb", "ccc", "y" * 1_000)] == [
        1,
        2,
        3,
        1_000,
    ]
    assert counts == {"ccc": 3}


def test_counts_from_bpe_vocabulary_approximate_bpe_encoding(spark, sample_root):
    model = sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path("piece_bpe_32k.model")
    )
    documents = records(spark.read.parquet(f"{sample_root}/sf0.001/documents.parquet"))

    total = (
        tokens.token_counts(spark, f"{sample_root}/sf0.001")
        .agg(F.sum("n_tokens"))
        .first()[0]
    )

    assert total == pytest.approx(
        sum(len(model.encode(row["text"])) for row in documents), rel=0.03
    )


def assert_packed(pieces, documents, tokenizer, capacity):
    """Assert that the pieces match the documents and are packed without gaps or overlaps; return sequence lengths."""
    expected = Counter()
    for doc_id, text in documents:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            expected[
                doc_id,
                piece,
                start,
                end - start,
                zlib.crc32(np.array(ids[start:end], "<u4")),
            ] += 1
    assert (
        Counter(
            (row.doc_id, row.piece, row.start, row.length, row.ids_crc32)
            for row in pieces
        )
        == expected
    )

    sequence_lengths = defaultdict(int)
    for row in sorted(pieces, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


def test_packs_sample_into_near_minimal_sequence_count(spark, sample_dir):
    documents = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )

    pieces = tokens.packed_pieces(spark, sample_dir).collect()

    sequence_lengths = assert_packed(
        pieces,
        documents,
        Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json")),
        1024,
    )
    assert len(sequence_lengths) <= 1.005 * sum(sequence_lengths.values()) / 1024


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_packs_all_edge_case_rows_across_multiple_pools(odd_documents, odd_rows, name):
    packed = pack_documents(
        odd_documents, get_tokenizer_path(name), capacity=64, pool_size=500
    )

    pieces = packed.withColumn("ids_crc32", crc32("ids")).collect()
    assert_packed(
        pieces,
        [row[:2] for row in odd_rows],
        Tokenizer.from_file(get_tokenizer_path(name)),
        64,
    )


def test_distributes_duplicate_rows_across_pools(spark, no_documents):
    duplicates = spark.range(2_000).select(
        lit(7).alias("doc_id"), lit("same text").alias("text")
    )

    pool_counts = (
        pack_documents(duplicates, pool_size=200)
        .groupBy(shiftright("sequence_id", 32))
        .count()
    )

    assert max(row["count"] for row in pool_counts.collect()) < 300
    assert pack_documents(no_documents).isEmpty()


def test_per_word_encoding_matches_full_text_encoding(chance):
    parts = [*"   \n\t\xa0\u2003\x85\x1c\0a'7éà×я!<.,", "the", "'s", "<|endoftext|>"]
    texts = [
        "".join(chance.choices(parts, k=chance.randrange(25))) for _ in range(5_000)
    ]
    tokenizer_json = Path(get_tokenizer_path("byte_bpe_50k.json")).read_text(
        encoding="utf-8"
    )
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encode = tokens._make_text_encoder(tokenizer_json)

    for batch in (
        pa.array(texts),
        pa.array(texts)[7:9],
        pa.array(["", "a ", "b"]),
        pa.array([""]),
    ):
        assert [ids.tolist() for ids in encode(batch)] == [
            tokenizer.encode(text).ids for text in batch.to_pylist()
        ]


def test_swaps_save_a_bin_compared_to_best_fit():
    # Best fit alone produces three bins: [5, 4], [3, 3, 3] and [2].
    assert sorted(map(sorted, pack_lengths([5, 4, 3, 3, 3, 2], 10))) == [
        [2, 3, 5],
        [3, 3, 4],
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(1, 40) | st.integers(9, 21), max_size=40))
def test_packing_is_valid_and_meets_lower_bound_or_is_locally_optimal(lengths):
    bins = pack_lengths(lengths, 40)

    assert sorted(length for items in bins for length in items) == sorted(lengths)
    assert all(0 < sum(items) <= 40 for items in bins)
    if len(bins) > max(
        math.ceil(sum(lengths) / 40), sum(length > 20 for length in lengths)
    ):
        for dst_bin, src_bin in permutations(bins, 2):
            for n_in, n_out in (1, 0), (1, 1), (2, 1), (1, 2):
                gains = {
                    sum(a) - sum(b)
                    for a in combinations(src_bin, n_in)
                    for b in combinations(dst_bin, n_out)
                }
                assert not any(
                    gain > 0 and sum(src_bin) < sum(dst_bin) + gain <= 40
                    for gain in gains
                )


def test_packing_is_almost_always_optimal_for_small_inputs(chance):
    @cache
    def find_optimum(lengths):
        """Return the minimum (bin count, last bin load) over all item orderings."""
        subproblems = (
            (find_optimum(lengths[:i] + lengths[i + 1 :]), last)
            for i, last in enumerate(lengths)
        )
        candidates = (
            (n, load + last) if load + last <= 100 else (n + 1, last)
            for (n, load), last in subproblems
        )
        return min(candidates, default=(1, 0))

    cases = [sorted(chance.randint(15, 60) for _ in range(9)) for _ in range(300)]

    excess_bins = Counter(
        len(pack_lengths(lengths, 100)) - find_optimum(tuple(lengths))[0]
        for lengths in cases
    )

    assert excess_bins.keys() <= {0, 1} and excess_bins[0] >= 0.98 * len(cases)
