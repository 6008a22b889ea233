"""SentencePiece ids of whole texts, with each distinct marked word segmented once.

A model whose pieces never hold a white-space marker after another character
splits every marked word (a run of markers and the characters up to the next
one) by itself.  So each task keeps a table of the distinct marked words of
its current stretch of text, has the library segment each of them once, and
joins the ids back by position.  The table is dropped with the stretch, so
memory stays bounded, and no words are shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from stackpulse.llm import tables
from stackpulse.llm.words import Spans, TextBlock, text_blocks

MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# Text whose distinct marked words are kept at a time.
STRETCH_BYTES = 8 << 20


def load_model(path: str) -> bytes:
    """Read a model and make sure that its words can be segmented one by one.

    Raises ValueError for a model that changes characters, trims white space,
    marks word ends instead of starts, or has a piece that crosses a marker.
    """
    with open(path, "rb") as file:
        data = file.read()
    model = sentencepiece_model_pb2.ModelProto.FromString(data)
    rules = model.normalizer_spec
    plain = (not rules.precompiled_charsmap and rules.add_dummy_prefix and rules.escape_whitespaces
             and not rules.remove_extra_whitespaces and not model.trainer_spec.treat_whitespace_as_suffix)
    if not plain or any(MARKER in p.piece.lstrip(MARKER) or p.type == p.USER_DEFINED for p in model.pieces):
        raise ValueError(f"{path}: words of this model can't be segmented one by one")
    return data


def _marked_words(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the marked words, without their first marker, and each row's bounds."""
    data = block.data
    space = data == 0x20
    opens = np.zeros(len(data) + 1, bool)
    opens[1:-1] = space[1:] & ~space[:-1]
    opens[block.offsets] = True
    opens = opens[:-1]
    starts = np.flatnonzero(opens)
    ends = np.append(starts[1:], len(data))
    bounds = np.searchsorted(starts, block.offsets)
    follows = np.ones(len(starts), np.int64)
    follows[bounds[:-1][np.diff(block.offsets) > 0]] = 0
    return starts + follows, ends, bounds


class _Segmenter:
    """Segments stretches of text with one model."""

    def __init__(self, model: bytes):
        self._library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._marker_id = self._library.piece_to_id(MARKER)

    def segment(self, blocks: list[TextBlock]) -> tuple[pa.Array, pa.Array]:
        """The ids and the decoded text of each row."""
        keys, where, lengths, bounds, base, words = [], [], [], [np.zeros(1, np.int64)], 0, 0
        for block in blocks:
            starts, ends, rows = _marked_words(block)
            keys.append(Spans(block.data, lower=False).hashes(starts, ends))
            where.append(starts + base)
            lengths.append(ends - starts)
            bounds.append(rows[1:] + words)
            base, words = base + len(block.data), words + len(starts)
        text = b"".join(block.data.tobytes() for block in blocks)
        _, first, position = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        starts = np.concatenate(where)[first]
        ends = starts + np.concatenate(lengths)[first]
        distinct = [text[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist())]
        ids = [found or [self._marker_id] for found in self._library.encode(distinct, num_threads=1)]
        decoded = [" " + t for t in self._library.decode(ids, num_threads=1)]

        bounds, position = np.concatenate(bounds), pa.array(position)
        joined = pa.array(ids, pa.list_(pa.int32())).take(position)
        offsets = joined.offsets.to_numpy()[bounds]
        texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)),
                                                        pa.array(decoded, pa.string()).take(position)), "")
        return (pa.ListArray.from_arrays(pa.array(offsets), joined.values), pc.utf8_slice_codeunits(texts, 1))


def _stretches(column: pa.Array) -> Iterator[list[TextBlock]]:
    held, size = [], 0
    for block in text_blocks(column):
        held.append(block)
        size += len(block.data)
        if size >= STRETCH_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def encode_texts(docs: DataFrame, model_path: str, text_col: str = "text",
                 ids_col: str = "ids", decoded_col: str = "decoded") -> DataFrame:
    """Add the ids of each text, and the text that those ids decode to.

    Ids are those of the library's ``encode`` for the whole text, without
    begin and end ids; a null or empty text has none and decodes to ''.  Other
    columns pass unchanged; columns already named like the new ones give way.
    The driver reads the model and sends it with the tasks.
    """
    model = load_model(model_path)
    docs = docs.select(*(docs[f"`{c}`"] for c in docs.columns if c not in (ids_col, decoded_col)))
    position = docs.columns.index(text_col)
    names = [f"c{k}" for k in range(len(docs.columns) + 2)]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = _Segmenter(model)
        for batch in batches:
            texts = pc.replace_substring(batch.column(position), MARKER, " ")
            for blocks in _stretches(texts):
                ids, decoded = segmenter.segment(blocks)
                rows = batch.slice(blocks[0].first, len(ids))
                yield pa.RecordBatch.from_arrays([*rows.columns, ids, decoded], names)

    return tables.map_batches(docs, encoded, (T.StructField(ids_col, T.ArrayType(T.IntegerType())),
                                              T.StructField(decoded_col, T.StringType())))


def decode_ids(df: DataFrame, model_path: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """Add the text of each list of ids; a null list gives a null text."""
    model = load_model(model_path)
    df = df.select(*(df[f"`{c}`"] for c in df.columns if c != text_col))
    position = df.columns.index(ids_col)
    names = [f"c{k}" for k in range(len(df.columns) + 1)]

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            texts = [None if ids is None else library.decode(ids) if ids else ""
                     for ids in batch.column(position).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names)

    return tables.map_batches(df, decoded, (T.StructField(text_col, T.StringType()),))


def default_model() -> str:
    """The 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def id_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """For each document: number of ids, and digests of the ids and of the decoded text."""
    coded = encode_texts(docs.select("doc_id", "text"), model_path)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def corpus_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the ids and the decoded text of every row of the ``documents`` table."""
    return id_digests(tables.read(spark, folder, "documents"), default_model())
