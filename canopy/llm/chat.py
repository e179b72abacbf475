"""Chat formatting on tokens.

Every turn becomes  START role SEP text END.  The marks are reserved ids that no text can
encode to; role and text are encoded on their own and spliced between them. The loss mask
of a batch is the prefix sum of +1 where an assistant's text begins and -1 where it ends.

For readers of the rendered text, strings in a text that look like control strings are
escaped: a backslash goes in behind their first character, and one more where backslashes
are there already, so that unescaping gives back exactly what was there.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Control strings of common chat templates, besides the marks of this one.
CONTROL = [START, SEP, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
ESCAPE = re.compile("|".join(rf"{re.escape(c[0])}\\*(?={re.escape(c[1:])})" for c in CONTROL))
UNESCAPE = re.compile("|".join(rf"{re.escape(c[0])}\\+(?={re.escape(c[1:])})" for c in CONTROL))


def escaped(s: str) -> str:
    return ESCAPE.sub(lambda m: m[0] + "\\", s)


def unescaped(s: str) -> str:
    return UNESCAPE.sub(lambda m: m[0][:-1], s)


class Template:
    """Encodes segments with the ranks of a ``.tiktoken`` file; the marks get the ids after them."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as f:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
        self.encoding = tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        free = max(ranks.values()) + 1
        self.start, self.sep, self.end = range(free, free + 3)

    def format(self, roles: list[str], texts: list[str], learned: str) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Token ids and loss mask of every turn."""
        encode, turns, marks = self.encoding.encode_ordinary, [], []
        for role, content in zip(roles, texts, strict=True):
            head = [self.start, *encode(escaped(role)), self.sep]
            body = encode(escaped(content))
            turns.append([*head, *body, self.end])
            marks.append((len(head), len(head) + len(body)) if role == learned else (0, 0))
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in turns])])
        change = np.zeros(bounds[-1] + 1, np.int64)
        np.add.at(change, bounds[:-1] + [a for a, _ in marks], 1)
        np.add.at(change, bounds[:-1] + [b for _, b in marks], -1)
        mask = np.cumsum(change) > 0
        return [np.array(t, np.int32) for t in turns], [mask[a:b] for a, b in zip(bounds, bounds[1:])]

    def read(self, ids: np.ndarray, mask: np.ndarray) -> tuple[str, str, str, int]:
        """Role, text, text under the loss mask, and characters of the rendered turn."""
        decode = lambda x: self.encoding.decode_bytes(x.tolist()).decode()
        at = int(np.flatnonzero(ids == self.sep)[0])
        role, content = decode(ids[1:at]), decode(ids[at + 1:-1])
        size = len(START) + len(role) + len(SEP) + len(content) + len(END)
        return unescaped(role), unescaped(content), unescaped(decode(ids[mask])), size


@cache
def template(path: str) -> Template:
    return Template(path)


def ranks_path(tokenizer: str | None) -> str:
    return tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def formatted_turns(turns: DataFrame, *, tokenizer: str | None = None, learned: str = "assistant") -> DataFrame:
    """(conv_id, turn, token_ids, loss_mask) of every turn; a conversation is its turns in order.

    turns: conv_id, turn, role, text; other columns are ignored. Null roles and texts are
    empty. The mask covers the text of ``learned`` turns, without the marks around it.
    tokenizer: path of a ``.tiktoken`` file that every executor can read; by default
    byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names.
    """
    path = ranks_path(tokenizer)

    def run(batches):
        for b in batches:
            for i in range(0, b.num_rows, 1000):
                part = b.slice(i, 1000)
                roles, texts = ([t or "" for t in part[c].to_pylist()] for c in ("role", "text"))
                ids, masks = template(path).format(roles, texts, learned)
                yield pa.RecordBatch.from_arrays(
                    [part["conv_id"], part["turn"], pa.array(ids, pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.bool_()))],
                    ["conv_id", "turn", "token_ids", "loss_mask"],
                )

    columns = (F.col(c).cast(t).alias(c) for c, t in
               (("conv_id", "long"), ("turn", "long"), ("role", "string"), ("text", "string")))
    return turns.select(*columns).mapInArrow(
        run, "conv_id long, turn long, token_ids array<int>, loss_mask array<boolean>"
    )


def conversation_digests(formatted: DataFrame, *, tokenizer: str | None = None) -> DataFrame:
    """What each formatted conversation says when it is read back: counts and SHA-256 digests.

    Turns stream through in order of (conv_id, turn, tokens) and only the state of a digest
    is kept, so a conversation of any length needs no memory. Turns with equal numbers are
    ordered by their tokens; null conv_ids are one conversation, null turns come first.
    """
    path = ranks_path(tokenizer)
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches):
        key, state = None, None
        close = lambda: [key, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]]
        for b in batches:
            rows = []
            for conv, ids, mask in zip(b["conv_id"].to_pylist(), b["token_ids"], b["loss_mask"], strict=True):
                if state is None or conv != key:
                    if state:
                        rows.append(close())
                    key, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                mask = np.array(mask.as_py(), bool)
                role, content, loss, size = template(path).read(ids.values.to_numpy(), mask)
                state[0] += 1
                state[1].update(f"{role}\n{content}\n".encode())
                state[2] += len(loss)
                state[3].update(loss.encode())
                state[4] += size
            yield table(rows)
        if state:
            yield table([close()])

    def table(rows):
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        columns = list(zip(*rows)) or [[]] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "token_ids")
    return ordered.mapInArrow(
        run,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
