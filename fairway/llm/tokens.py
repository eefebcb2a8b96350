"""Token counting and sequence packing for LLM training data."""

import heapq
import io
import json
import math
import os
import re
from array import array
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping
from itertools import combinations, pairwise
from operator import itemgetter
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    floor,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer, pre_tokenizers

Splitter = Callable[[str], list[str]]

# Unigram tokenizers replace spaces with this marker, and score unknown characters at their minimum minus this penalty.
SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0
# In single precision, SentencePiece rebases path scores to zero whenever their magnitude exceeds this limit.
SCORE_LIMIT = 100_000
CACHED_WORDS, CACHED_LENGTH = 1_000_000, 32

# SentencePiece protobuf constants: field numbers, piece types and model types.
PIECE_FIELD, TRAINER_FIELD, KIND_FIELD = 1, 2, 3
NORMAL, USER_DEFINED, BYTE = 1, 4, 6
UNIGRAM, BPE = 1, 2

# In byte-level BPE, a space always starts a new token unless it is followed by whitespace or a special token.
# This lookup table marks the UTF-8 bytes that cannot start either of those.
IS_WORD_START_BYTE = np.array(
    [byte > 0x20 and byte not in b"<\xc2\xe1\xe2\xe3" for byte in range(256)]
)
TEXTS_PER_BATCH = 256
WORDS_PER_CALL = 200
PIECES_PER_BATCH = 1_000


def token_counts(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Count the tokens in each document, treating special tokens as plain text.

    ``model_file`` is a SentencePiece ``.model`` or a unigram tokenizer ``.json``, and defaults to
    ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``. Unigram counts are exact because they use the tokenizer's own
    normaliser, pre-tokenizer and arithmetic. BPE models, including the default, store ranks instead of log
    probabilities. Their pieces are scored by Zipf's law, so the counts only approximate those of the BPE merges.
    Other tokenizer types raise ``ValueError``.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    model_file = Path(
        model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    read_model = (
        _read_tokenizer_json if model_file.suffix == ".json" else _read_sentencepiece
    )
    return count_tokens(documents, *read_model(model_file.read_bytes()))


def count_tokens(
    documents: DataFrame,
    vocabulary: Mapping[str, float],
    byte_fallback: bool = False,
    make_splitter: Callable[[], Splitter] | None = None,
    single_precision: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens``, the length of the Viterbi segmentation of each row's full text.

    Tokens are never materialised. Each task calls ``make_splitter`` to build a function that normalises a text and
    splits it into words, which are segmented independently. The default matches the Metaspace pre-tokenizer of the
    ``tokenizers`` library. Unknown characters count as one token per UTF-8 byte with ``byte_fallback``, and otherwise
    as one token per consecutive run. Ties go to the path with the longest final piece. With ``single_precision``, path
    scores are rounded to float32 at each step.

    Null or empty texts have zero tokens, and memory use is linear in text or word length. Null ids and duplicate rows
    are counted like any other row, empty input returns no rows, and other columns are ignored.
    """
    broadcast_vocabulary = documents.sparkSession.sparkContext.broadcast(
        dict(vocabulary)
    )

    @arrow_udf("bigint")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = TokenCountCache(
            _make_viterbi_counter(
                broadcast_vocabulary.value, byte_fallback, single_precision
            )
        )
        split = make_splitter() if make_splitter else _split_before_spaces
        for texts in batches:
            words_per_text = (split(text.as_py() or "") for text in texts)
            yield pa.array(
                [sum(map(cache.__getitem__, words)) for words in words_per_text],
                pa.int64(),
            )

    return documents.select("doc_id", count_tokens_udf("text").alias("n_tokens"))


class TokenCountCache(dict):
    """Bounded cache of per-word token counts, computed on a miss. Only short words are cached."""

    def __init__(self, count_word: Callable[[str], int]):
        self.count_word = count_word

    def __missing__(self, word: str) -> int:
        count = self.count_word(word)
        if len(word) <= CACHED_LENGTH:
            if len(self) == CACHED_WORDS:
                self.clear()
            self[word] = count
        return count


def _split_before_spaces(text: str) -> list[str]:
    prefixed = " " + text.replace(SPACE_MARKER, " ").removeprefix(" ") if text else ""
    return prefixed.replace(" ", " " + SPACE_MARKER).split(" ")[1:]


def _make_viterbi_counter(
    vocabulary: Mapping[str, float], byte_fallback: bool, single_precision: bool
) -> Callable[[str], int]:
    automaton = ahocorasick.Automaton()
    for piece, score in vocabulary.items():
        automaton.add_word(piece, (len(piece), score, False))
    automaton.make_automaton()
    alphabet = {piece for piece in vocabulary if len(piece) == 1}
    typecode = "f" if single_precision else "d"
    neg_inf = array(typecode, [-math.inf])
    rounded = array(typecode, [min(vocabulary.values()) - UNKNOWN_PENALTY])
    unknown_piece = (1, rounded[0], True)

    def count_word_tokens(word: str) -> int:
        matches = automaton.iter(word)
        if not alphabet.issuperset(word):
            unknown_matches = (
                (pos, unknown_piece)
                for pos, char in enumerate(word)
                if char not in alphabet
            )
            matches = heapq.merge(matches, unknown_matches, key=itemgetter(0))

        # Viterbi state for the prefix ending at each position (-1 is the empty prefix): the best score, that path's
        # token count, and whether its last token is unknown. Matches are ordered by end position, longest first, and
        # only a strictly higher score replaces a path, so ties go to the longest final piece.
        scores = neg_inf * (len(word) + 1)
        counts = [0] * (len(word) + 1)
        unknown_ends = set()
        scores[-1], rebase_pos, shift, starts_before_rebase = 0, -1, 0, False
        for end, (length, score, is_unknown) in matches:
            score += scores[end - length]
            if single_precision:
                if starts_before_rebase and end - length >= rebase_pos:
                    scores[end] -= shift
                rounded[0], starts_before_rebase = score, end - length < rebase_pos
                score = rounded[0]
            if score > scores[end]:
                scores[end], counts[end] = score, counts[end - length] + 1
                if is_unknown:
                    counts[end] += (
                        len(word[end].encode()) - 1
                        if byte_fallback
                        else -(end - 1 in unknown_ends)
                    )
                    unknown_ends.add(end)
            if single_precision and length == 1 and abs(scores[end]) > SCORE_LIMIT:
                rebase_pos, shift, scores[end] = end, scores[end], 0
        return counts[len(word) - 1]

    return count_word_tokens


def _read_tokenizer_json(definition: bytes) -> tuple:
    """Parse a ``tokenizers`` JSON definition into arguments for ``count_tokens``."""
    config = json.loads(definition)
    if config["model"].get("type") != "Unigram":
        raise ValueError("The tokenizer has no scores for its pieces")
    if not all(token["special"] for token in config.get("added_tokens", [])):
        raise ValueError(
            "The tokenizer has added tokens, which are matched outside its unigram model"
        )

    def make_splitter() -> Splitter:
        tokenizer = Tokenizer.from_buffer(definition)
        normalizer = tokenizer.normalizer
        pre_tokenizer = tokenizer.pre_tokenizer

        def split(text: str) -> list[str]:
            text = text if normalizer is None else normalizer.normalize_str(text)
            return (
                [text]
                if pre_tokenizer is None
                else [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
            )

        return split

    return (
        dict(config["model"]["vocab"]),
        config["model"].get("byte_fallback", False),
        make_splitter,
    )


def _read_sentencepiece(definition: bytes) -> tuple:
    """Parse a SentencePiece model into ``count_tokens`` arguments. Unigram models segment each text as one word."""
    model = sentencepiece.SentencePieceProcessor(model_proto=definition)
    fields = list(_iter_protobuf_fields(definition))
    kinds = [
        dict(_iter_protobuf_fields(value)).get(KIND_FIELD, NORMAL)
        for field, value in fields
        if field == PIECE_FIELD
    ]
    model_type = dict(_iter_protobuf_fields(dict(fields).get(TRAINER_FIELD, b""))).get(
        KIND_FIELD, UNIGRAM
    )
    vocabulary = {
        model.id_to_piece(i): model.get_score(i)
        for i, kind in enumerate(kinds)
        if kind == NORMAL
    }
    if model_type == BPE:
        harmonic_sum = sum(1 / rank for rank in range(1, len(vocabulary) + 1))
        return {
            piece: -math.log(rank * harmonic_sum)
            for rank, piece in enumerate(vocabulary, start=1)
        }, BYTE in kinds
    if model_type != UNIGRAM or USER_DEFINED in kinds:
        raise ValueError(
            "The model is no unigram model, or has user-defined pieces, whose scores it does not state"
        )

    def make_splitter() -> Splitter:
        normalize = sentencepiece.SentencePieceProcessor(
            model_proto=definition
        ).normalize
        return lambda text: [normalize(text)]

    return vocabulary, BYTE in kinds, make_splitter, True


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield a protobuf message's field numbers and values, to read fields the SentencePiece API does not expose."""
    stream = io.BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 128 else byte - 128 + 128 * read_varint()

    while stream.tell() < len(message):
        field, wire_type = divmod(read_varint(), 8)
        yield field, (
            read_varint()
            if wire_type == 0
            else stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
        )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and a checksum of its token ids."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(documents, tokenizer_file).select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 1024,
    eos_token_id: int = 2,
    pool_size: int = 16_384,
) -> DataFrame:
    """Tokenise documents and bin-pack them into sequences of at most ``capacity`` tokens.

    ``eos_token_id`` is appended to each document. Only documents longer than ``capacity`` are split: the first piece
    holds the remainder and the rest are full length. Returns one row per piece with ``doc_id``, ``piece``, ``start``
    within the document, ``length``, ``ids`` as little-endian uint32, ``sequence_id`` and ``offset`` in that sequence.
    ``tokenizer_file`` is a ``tokenizers`` JSON file and defaults to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.

    Pieces are hash-partitioned into pools averaging at most ``pool_size`` pieces, which are packed independently. Pools
    have similar length distributions, so this costs about one extra sequence per pool, and each sequence mixes
    documents from across the corpus.

    A null or empty text becomes the single token ``eos_token_id``. Duplicate rows and null ids are kept. Pieces of
    equal length are placed in ``doc_id`` order. Empty input returns no rows, and other columns are ignored.
    """
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    definition = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    texts = documents.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )
    piece_schema = "doc_id long, piece int, start long, length long, ids binary"

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = _make_text_encoder(definition.value)
        names = ["doc_id", "piece", "start", "length", "ids", "row_hash", "copy"]
        types = [
            pa.int64(),
            pa.int32(),
            pa.int64(),
            pa.int64(),
            pa.binary(),
            pa.int64(),
            pa.int64(),
        ]
        seen_counts, pieces = Counter(), []
        for batch in batches:
            rows = zip(
                batch["doc_id"].to_pylist(),
                batch["row_hash"].to_pylist(),
                encode(batch["text"]),
                strict=True,
            )
            for doc_id, row_hash, ids in rows:
                ids = np.append(ids, eos_token_id).astype("<u4")
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                for piece_idx, (start, end) in enumerate(pairwise([0, *ends])):
                    payload = ids[start:end].tobytes()
                    pieces.append(
                        (
                            doc_id,
                            piece_idx,
                            start,
                            end - start,
                            payload,
                            row_hash,
                            seen_counts[row_hash],
                        )
                    )
                seen_counts[row_hash] += 1
                if len(pieces) >= PIECES_PER_BATCH:
                    yield pa.record_batch(
                        list(map(pa.array, zip(*pieces), types)), names
                    )
                    pieces = []
        if pieces:
            yield pa.record_batch(list(map(pa.array, zip(*pieces), types)), names)

    def pack_pool(key: tuple[pa.Scalar, ...], pool: pa.Table) -> pa.Table:
        lengths = pool["length"].to_pylist()
        rows_by_length = defaultdict(list)
        sort_keys = [(name, "descending") for name in ("doc_id", "piece", "row_hash")]
        for row in pc.sort_indices(pool, sort_keys).to_pylist():
            rows_by_length[lengths[row]].append(row)
        sequence_ids, offsets = np.zeros((2, len(pool)), np.int64)
        for sequence_id, sequence in enumerate(
            pack_lengths(lengths, capacity), start=key[0].as_py() << 32
        ):
            offset = 0
            for length in sequence:
                row = rows_by_length[length].pop()
                sequence_ids[row], offsets[row] = sequence_id, offset
                offset += length
        pieces = pool.drop_columns(["row_hash", "pool"])
        return pieces.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )

    # Every token is at least one byte, so byte length bounds the piece count without tokenising twice.
    max_pieces = (
        texts.agg(F.sum(floor(octet_length("text") / capacity) + 1)).first()[0] or 1
    )
    # Salt duplicate rows with their occurrence number so they spread across pools instead of causing skew.
    salt = when(col("copy") > 0, struct("copy", spark_partition_id()))
    return (
        texts.withColumn("row_hash", xxhash64("doc_id", "text"))
        .mapInArrow(tokenize_and_split, f"{piece_schema}, row_hash long, copy long")
        .withColumn(
            "pool",
            pmod(
                xxhash64("row_hash", "piece", salt), math.ceil(max_pieces / pool_size)
            ),
        )
        .drop("copy")
        .groupBy("pool")
        .applyInArrow(pack_pool, f"{piece_schema}, sequence_id long, offset long")
    )


def _make_text_encoder(definition: str) -> Callable[[pa.Array], Iterator[np.ndarray]]:
    """Build a function mapping texts to token ids. For plain byte-level BPE, it encodes each distinct word once."""
    # Each Spark task has one core, so a tokenizer thread pool would only add overhead.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> np.ndarray:
        return np.array(
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.uint32,
        )

    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if not (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            re.fullmatch("<[!-~]+", token.content) and not token.rstrip
            for token in added_tokens
        )
    ):
        return lambda texts: (encode(text.as_py()) for text in texts)
    byte_lengths = np.array(
        [
            len(tokenizer.id_to_token(token_id))
            for token_id in range(tokenizer.get_vocab_size())
        ]
    )

    def encode_by_word(texts: pa.Array) -> Iterator[np.ndarray]:
        chunks = [
            _split_words(texts.slice(start, TEXTS_PER_BATCH))
            for start in range(0, len(texts), TEXTS_PER_BATCH)
        ]
        text_offsets = np.cumsum(
            [
                0,
                *(
                    n_words
                    for chunk in chunks
                    for n_words in chunk.value_lengths().to_pylist()
                ),
            ]
        )
        words = (
            pa.chunked_array([chunk.values for chunk in chunks], pa.string())
            .dictionary_encode()
            .combine_chunks()
        )
        # Python workers are reused after this job, so release the memory from its largest allocation.
        del chunks
        pa.default_memory_pool().release_unused()
        distinct_words = words.dictionary
        _, offsets, data = distinct_words.buffers()
        offsets, data = (
            np.frombuffer(offsets, np.int32, len(distinct_words) + 1),
            data.to_pybytes() + b"  ",
        )

        # Encode the distinct words as concatenated text. A word that started a text must also start a tokenizer call.
        first_bytes, second_bytes = (
            np.frombuffer(data, np.uint8)[offsets + i] for i in (0, 1)
        )
        starts_call = (first_bytes != ord(" ")) | ~IS_WORD_START_BYTE[second_bytes]
        starts_call[::WORDS_PER_CALL] = starts_call[-1] = True
        ids = np.concatenate(
            [
                encode(data[start:end].decode())
                for start, end in pairwise([0, *offsets[starts_call]])
            ]
        )
        ids_by_word = pa.LargeListArray.from_arrays(
            np.cumsum(byte_lengths[ids]).searchsorted(offsets, "right"), ids
        )
        for start, end in pairwise(text_offsets):
            yield ids_by_word.take(words.indices[start:end]).values.to_numpy()

    return encode_by_word


def _split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into words, keeping each word's leading space."""
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(texts)], texts), pa.scalar("", texts.type)
    )[0].as_buffer()
    data = np.frombuffer(joined, np.uint8)
    text_offsets = np.cumsum([0, *pc.binary_length(texts).to_pylist()])
    space_positions = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_positions] = IS_WORD_START_BYTE[data[1:][space_positions]]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), joined
    )
    return pa.ListArray.from_arrays(word_offsets.searchsorted(text_offsets), words)


def pack_lengths(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack ``lengths`` into bins using best-fit decreasing, followed by a local search over the underfull bins.

    The search moves one item, or makes a one-for-one or two-for-one swap, whenever the receiving bin ends up fuller
    than the donor bin was. This increases the sum of squared loads, concentrating free space in a few bins until they
    are empty. It stops when no improving exchange remains or the bin count reaches its lower bound.
    """
    bins, open_bins = [], []
    for length in sorted(lengths, reverse=True):
        pos = bisect_left(open_bins, (length, 0))
        if pos == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_idx = open_bins.pop(pos)
        bins[bin_idx].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_idx))

    def get_movable_subsets(items: list[int]) -> list[tuple[int, ...]]:
        length_counts = Counter(items)
        equal_pairs = [
            (length, length) for length, count in length_counts.items() if count > 1
        ]
        return [*zip(length_counts), *combinations(length_counts, 2), *equal_pairs]

    min_bins = max(
        math.ceil(sum(lengths) / capacity),
        sum(2 * length > capacity for length in lengths),
    )
    improved = True
    while improved and len(bins) > min_bins:
        # Index the underfull bins' movable subsets by total size, with the minimum load retained after removing one.
        # An exchange is an improvement if the bin giving up the larger subset retains less load than the other bin.
        underfull = sorted((items for items in bins if sum(items) < capacity), key=sum)
        candidates_by_size = defaultdict(list)
        for items in underfull:
            for subset in get_movable_subsets(items):
                candidates_by_size[sum(subset)].append((items, subset))
        min_retained = np.full(capacity + 1, capacity)
        for size, ((items, _), *_) in candidates_by_size.items():
            min_retained[size] = sum(items) - size

        def try_exchange(receiver: list[int]) -> bool:
            for sent in [(), *get_movable_subsets(receiver)]:
                size = sum(sent)
                retained = sum(receiver) - sum(sent)
                for gain in np.flatnonzero(
                    min_retained[size + 1 : capacity - retained + 1] < retained
                )[::-1].tolist():
                    for donor, received in candidates_by_size[size + 1 + gain]:
                        improves = (
                            donor is not receiver
                            and sum(donor) - sum(received) < retained
                            and len(sent + received) <= 3
                        )
                        if improves and all(
                            donor.count(length) >= received.count(length)
                            for length in received
                        ):
                            for source, target, subset in (donor, receiver, received), (
                                receiver,
                                donor,
                                sent,
                            ):
                                for length in subset:
                                    source.remove(length)
                                    target.append(length)
                            return True
            return False

        improved = sum(try_exchange(items) for items in reversed(underfull)) > 0
        bins = [items for items in bins if items]
    return bins
