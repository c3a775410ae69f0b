r"""Chat formatting at token level.

Every role and text is encoded by itself; reserved ids, which no text can
produce, are spliced between them:

    TURN role BODY text END   TURN role BODY text END ...

In written form these ids read ``<turn>``, ``<body>`` and ``</turn>``. Where a
role or text holds such a string itself, or a backslash, a backslash is put in
front, so the written form can be read back as well. The loss mask is a prefix
sum over +1 where an assistant's text begins and -1 where it ends.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import as_bytes, pieces
from tidemark.llm.tokenizer import encoding, rank_file

CONTROLS = ("<turn>", "<body>", "</turn>")
#: First of the three reserved ids; ids below are the tokenizer's own.
FIRST_RESERVED = 50_256
TURN, BODY, END = range(FIRST_RESERVED, FIRST_RESERVED + 3)

_TO_ESCAPE = re.compile(r"\\|" + "|".join(map(re.escape, CONTROLS)))
_ESCAPED = re.compile(r"\\(.)", re.S)


def escape(text: str) -> str:
    """``text`` with a backslash before every backslash and control string."""
    return _TO_ESCAPE.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def format_turns(conversations: DataFrame, ranks: bytes | None = None) -> DataFrame:
    """One row per turn of ``conversations(conv_id, turn, role, text)``: its token ids and loss mask.

    Returns conv_id, turn, role, ids, loss (0 or 1 per id) and formatted, the
    written form. A conversation's form is that of its turns in order. Null
    roles and texts count as empty; the mask covers the texts of turns whose
    role is ``assistant``. Repeated rows are turns of their own.
    """
    ranks = ranks or rank_file()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(ranks).encode_ordinary
        for batch in pieces(batches):
            ids, masks, written = [], [], []
            for role, text in zip(as_bytes(batch["role"]), as_bytes(batch["text"]), strict=True):
                role, text = escape(role.decode()), escape(text.decode())
                head = [TURN, *encode(role), BODY]
                row = [*head, *encode(text), END]
                step = np.zeros(len(row) + 1, np.int8)
                if role == "assistant":
                    step[len(head)] += 1
                    step[len(row) - 1] -= 1
                ids.append(row)
                masks.append(np.cumsum(step[:-1], dtype=np.int8))
                written.append(f"{CONTROLS[0]}{role}{CONTROLS[1]}{text}{CONTROLS[2]}")
            yield pa.RecordBatch.from_arrays(
                [
                    batch["conv_id"], batch["turn"], batch["role"],
                    pa.array(ids, pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.int8())), pa.array(written, pa.string()),
                ],
                names=["conv_id", "turn", "role", "ids", "loss", "formatted"],
            )

    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    return rows.mapInArrow(
        run, "conv_id long, turn long, role string, ids array<int>, loss array<tinyint>, formatted string"
    )


def conversation_digests(turns: DataFrame, ranks: bytes | None = None) -> DataFrame:
    """Read formatted turns back and sum up each conversation.

    ``turns`` as from :func:`format_turns`. Returns conv_id, n_turns,
    turns_sha256 (of role, newline, text, newline for every turn), loss_chars
    and loss_sha256 (of all text under the loss mask) and formatted_chars.
    Turns come in the order of turn, then of their written form; null turn
    numbers come first. Rows stream past in order, so a conversation of any
    length takes no more memory than its longest turn.
    """
    ranks = ranks or rank_file()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = encoding(ranks).decode_bytes
        schema = pa.schema(
            [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
             ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
        )
        started, now, done = False, None, []
        count, all_turns, loss_chars, loss_text, chars = 0, hashlib.sha256(), 0, hashlib.sha256(), 0

        def result() -> dict:
            values = (now, count, all_turns.hexdigest(), loss_chars, loss_text.hexdigest(), chars)
            return dict(zip(schema.names, values, strict=True))

        for batch in batches:
            for conv, ids, loss, size in zip(*(batch[c].to_pylist() for c in ("conv_id", "ids", "loss", "chars")), strict=True):
                if not started or conv != now:
                    if started:
                        done.append(result())
                    started, now = True, conv
                    count, all_turns, loss_chars, loss_text, chars = 0, hashlib.sha256(), 0, hashlib.sha256(), 0
                body = ids.index(BODY)
                role, text = (unescape(decode(part).decode()) for part in (ids[1:body], ids[body + 1 : -1]))
                under = unescape(decode([i for i, m in zip(ids, loss, strict=True) if m]).decode())
                count += 1
                chars += size
                loss_chars += len(under)
                all_turns.update(f"{role}\n{text}\n".encode())
                loss_text.update(under.encode())
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        if started:
            yield pa.RecordBatch.from_pylist([result()], schema)

    ordered = (
        turns.select("conv_id", "turn", "ids", "loss", F.length("formatted").alias("chars"), "formatted")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "formatted")
        .select("conv_id", "ids", "loss", "chars")
    )
    return ordered.mapInArrow(
        run,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
