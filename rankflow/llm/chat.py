"""Conversations as training text with a loss mask.

A turn is written as ``<s>role``, a line feed, its text and ``</s>`` with a
line feed. Control strings inside roles and texts get a backslash behind their
first character, or one more if they have some, so they never look like the
template and can be read back exactly.

Texts are assembled by column: segment lengths give offsets in one buffer, and
each column's bytes are scattered to their places at once.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rankflow.llm.words import flat_bytes, whole_groups

#: Strings that steer a chat model, without their first characters.
CONTROLS = ["s>", "/s>", "INST]", "/INST]", "<SYS>>", "</SYS>>"]
_AFTER = "|".join(re.escape(c) for c in CONTROLS)
_PLAIN = rf"([<\[])(\\*)({_AFTER})"
_ESCAPED = re.compile(rf"([<\[])\\(\\*)({_AFTER})")
_TURN = re.compile(r"<s>([^\n]*)\n(.*?)</s>\n", re.DOTALL)
OPEN, MIDDLE, CLOSE = b"<s>", b"\n", b"</s>\n"

FORMATTED = "conv_id long, formatted string, loss_start array<int>, loss_end array<int>"


def escape(column: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(column.cast(pa.string()).fill_null(""), _PLAIN, r"\1\\\2\3")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def _escape_role(column: pa.Array) -> pa.Array:
    """A role stays on one line: its backslashes are doubled and line feeds written as \\\\n."""
    column = pc.replace_substring(column.cast(pa.string()).fill_null(""), "\\", "\\\\")
    return escape(pc.replace_substring(column, "\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(\\|n)", lambda m: "\n" if m[1] == "n" else "\\", unescape(role))


def assemble(roles: pa.Array, texts: pa.Array, groups: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """One string for each group of turns, and each turn's text span in bytes of its string.

    groups: the index of the first turn of each group, and the number of turns.
    """
    columns = [flat_bytes(_escape_role(roles)), flat_bytes(escape(texts))]
    role_size, text_size = (np.diff(offsets) for _, offsets in columns)
    size = len(OPEN) + role_size + len(MIDDLE) + text_size + len(CLOSE)
    turn = np.concatenate([[0], np.cumsum(size)])
    role_at = turn[:-1] + len(OPEN)
    text_at = role_at + role_size + len(MIDDLE)
    out = np.empty(turn[-1], np.uint8)
    for mark, at in ((OPEN, turn[:-1]), (MIDDLE, role_at + role_size), (CLOSE, text_at + text_size)):
        for i, byte in enumerate(mark):
            out[at + i] = byte
    for (data, offsets), at in zip(columns, (role_at, text_at), strict=True):
        out[np.repeat(at - offsets[:-1], np.diff(offsets)) + np.arange(len(data))] = data
    starts = turn[groups]
    strings = pa.Array.from_buffers(
        pa.large_string(), len(groups) - 1, [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(out)]
    )
    base = np.repeat(starts[:-1], np.diff(groups))
    return strings.cast(pa.string()), text_at - base, text_at + text_size - base


def _format(batches):
    for batch in whole_groups(batches, "conv_id"):
        ids = batch.column("conv_id").to_numpy(zero_copy_only=False)
        missing = batch.column("conv_id").is_null().to_numpy(zero_copy_only=False)
        new = np.ones(len(ids), bool)
        new[1:] = (ids[1:] != ids[:-1]) & ~(missing[1:] & missing[:-1])
        groups = np.append(np.flatnonzero(new), len(ids))
        strings, start, end = assemble(batch.column("role"), batch.column("text"), groups)
        told = pc.equal(batch.column("role"), "assistant").fill_null(False).to_numpy(zero_copy_only=False)
        offsets = np.concatenate([[0], np.cumsum(told)])[groups].astype(np.int32)
        spans = [pa.ListArray.from_arrays(offsets, x[told].astype(np.int32)) for x in (start, end)]
        keys = batch.column("conv_id").take(pa.array(groups[:-1]))
        yield pa.RecordBatch.from_arrays([keys, strings, *spans], ["conv_id", "formatted", "loss_start", "loss_end"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """One training text for each conversation.

    turns: conv_id, turn, role, text; other columns are left aside. Turns are
    ordered by turn (null first), then role and text; repeated rows stay. A
    null role or text counts as empty, and a null conv_id is a conversation of
    its own. The loss mask covers the texts of the role "assistant".

    Returns conv_id, formatted, loss_start and loss_end (byte spans of the
    mask). A conversation is one string and thus one task's work. An empty
    table gives no rows.
    """
    rows = turns.selectExpr("cast(conv_id as long) conv_id", "turn", "role", "text").repartition("conv_id")
    return rows.sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_format, FORMATTED)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    return [(_unescape_role(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def read_loss(formatted: str, starts, ends) -> str:
    """The text under the loss mask, as it was before formatting."""
    raw = formatted.encode()
    return "".join(unescape(raw[a:b].decode()) for a, b in zip(starts, ends, strict=True))
