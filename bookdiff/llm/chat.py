"""Chats formatted for training: one text per conversation, and which part of it to learn.

A turn becomes ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a
line break. Strings that control chat models are escaped in texts and roles by a
backslash behind their first sign, which ``unescape`` takes out again.

Texts are assembled by columns. For a batch of turns, the lengths of all headers,
texts and endings give every segment's place in the result; one scatter copies all
bytes into a buffer allocated once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
# Control strings of common chat templates, this one's included.
CONTROLS = (START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
ESCAPABLE = r"([<\[])(\\*)(" + "|".join(re.escape(c[1:]) for c in CONTROLS) + ")"
ESCAPED = re.compile(r"([<\[])\\(\\*)(" + "|".join(re.escape(c[1:]) for c in CONTROLS) + ")")
ROLE_ESCAPE = re.compile(r"\\([n\\])")
TURN = re.compile(re.escape(START) + r"(.*?)\n(.*?)" + re.escape(END) + "\n", re.S)
# Bytes assembled at once; the scatter needs eight more for each.
CHUNK = 4 << 20
PART = "conv_id long, part long, text string, learn array<struct<start: int, end: int>>"


def format_chats(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``part``, ``text`` and ``learn``: the formatted turns of every conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns go by ``turn`` (nulls first), ties by role, then text; repeated
    rows are repeated turns. Null roles and texts count as empty. Most conversations
    are one part; long ones, and those at the edge of a partition, are several whose
    texts follow each other by ``part``. ``learn`` lists the places of assistant
    texts in code points, end exclusive.

    Rows are dealt and sorted by conversation and turn together, so a conversation of
    any length is spread over tasks.
    """
    rows = turns.select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return (
        rows.orderBy("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text", F.spark_partition_id().alias("partition"))
        .mapInArrow(_format, PART)
    )


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part = 0
    for batch in batches:
        for rows in _chunks(batch):
            done = _assemble(rows, part)
            part += len(done)
            yield done


def _chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of about ``CHUNK`` bytes of text, at least one row each."""
    sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
    chunk = (np.cumsum(sizes) - sizes) // CHUNK
    edges = [0, *(np.flatnonzero(np.diff(chunk)) + 1).tolist(), len(sizes)]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def _assemble(rows: pa.RecordBatch, part: int) -> pa.RecordBatch:
    """One row per conversation of sorted ``rows``, its parts numbered from ``part`` on."""
    n = len(rows)
    # A role is one line: its line breaks and backslashes are written as \n and \\.
    roles = pc.replace_substring(pc.replace_substring(_escaped(rows["role"]), "\\", "\\\\"), "\n", "\\n")
    heads = pc.binary_join_element_wise(START, roles, "\n", "")
    # Three segments a turn: header, text, ending.
    sources = [_bytes(heads), _bytes(_escaped(rows["text"])), _bytes(pa.array([f"{END}\n"]))]
    starts = np.column_stack([sources[0][1][:-1], sources[1][1][:-1], np.zeros(n, np.int64)])
    sizes = np.column_stack([np.diff(sources[0][1]), np.diff(sources[1][1]), np.full(n, len(sources[2][0]))])
    place = np.concatenate([[0], np.cumsum(sizes)])
    out = np.empty(place[-1], np.uint8)
    for i, (source, _) in enumerate(sources):
        size, to = sizes[:, i], place[:-1].reshape(n, 3)[:, i]
        step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        out[np.repeat(to, size) + step] = source[np.repeat(starts[:, i], size) + step]
    conv = rows["conv_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
    first = np.concatenate([[0], np.flatnonzero(np.diff(conv)) + 1])
    edges = np.append(place[:-1].reshape(n, 3)[first, 0], place[-1])
    text = pa.StringArray.from_buffers(len(first), pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(out))
    # Places in code points: bytes that begin a character, counted from the start of the conversation.
    letters = np.concatenate([[0], np.cumsum((out & 0xC0) != 0x80)])
    learned = np.flatnonzero(pc.equal(rows["role"], "assistant").to_numpy(zero_copy_only=False))
    owner = np.searchsorted(first, learned, "right") - 1
    begin = place[:-1].reshape(n, 3)[learned, 1]
    spans = [letters[p] - letters[edges[owner]] for p in (begin, begin + sizes[learned, 1])]
    learn = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(owner, np.arange(len(first) + 1)), pa.int32()),
        pa.StructArray.from_arrays([pa.array(s, pa.int32()) for s in spans], ["start", "end"]),
    )
    partition = rows["partition"][0].as_py()
    numbers = (partition << 33) + part + np.arange(len(first))
    return pa.record_batch({"conv_id": rows["conv_id"].take(pa.array(first)), "part": numbers, "text": text, "learn": learn})


def _escaped(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, ESCAPABLE, r"\1\\\2\3")


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each one starts (and the last ends)."""
    _, offsets, data = pa.concat_arrays([texts]).buffers()
    starts = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), starts


def unescape(text: str) -> str:
    """The text as it was before formatting."""
    return ESCAPED.sub(r"\1\2\3", text)


def parse_chat(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of every turn in formatted text."""
    for turn in TURN.finditer(text):
        yield unescape(ROLE_ESCAPE.sub(lambda m: m[1].replace("n", "\n"), turn[1])), unescape(turn[2])


DIGEST = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)
KIND = pa.schema(
    [(n, pa.string() if t == "string" else pa.int64()) for n, t in (column.split() for column in DIGEST.split(", "))]
)


def chat_digests(parts: DataFrame) -> DataFrame:
    """What the formatted chats say when read back, one row per conversation.

    ``turns_sha256`` covers role, line break, text and line break of every turn, and
    ``loss_sha256`` the text to learn, both unescaped. Parts stream through in order,
    so a long conversation is never held whole.
    """
    return parts.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(_digest, DIGEST)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, counts, hashes = None, None, None
    for batch in batches:
        done = []
        for conv_id, text, learn in zip(batch["conv_id"], batch["text"], batch["learn"]):
            if counts is None or conv_id.as_py() != conv:
                if counts:
                    done.append(_summary(conv, counts, hashes))
                conv, counts, hashes = conv_id.as_py(), [0, 0, 0], (hashlib.sha256(), hashlib.sha256())
            text = text.as_py()
            for role, said in parse_chat(text):
                counts[0] += 1
                hashes[0].update(f"{role}\n{said}\n".encode())
            for span in learn.as_py():
                learned = unescape(text[span["start"] : span["end"]])
                counts[1] += len(learned)
                hashes[1].update(learned.encode())
            counts[2] += len(text)
        if done:
            yield pa.RecordBatch.from_pylist(done, KIND)
    if counts:
        yield pa.RecordBatch.from_pylist([_summary(conv, counts, hashes)], KIND)


def _summary(conv: int | None, counts: list[int], hashes: tuple) -> dict:
    turns, learned = (h.hexdigest() for h in hashes)
    values = (conv, counts[0], turns, counts[1], learned, counts[2])
    return dict(zip(KIND.names, values))
