"""Chat conversations as training windows of a token budget, with a mask over what is to be learnt.

Turns are streamed in order.  Running sums of their token counts choose spans
of whole turns that fit the budget; each window begins with the system turn and
some turns of history.  Repeated turns are masked, so every assistant turn is
learnt exactly once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUDGET, HISTORY = 1024, 256
TOKENIZER = "byte_bpe_50k.json"
#: Turns that are tokenised at once.
AT_ONCE = 256

# Each turn reads ``<s>[role]``, its text and ``</s>``; a repeated one begins with ``<s>+[role]``.
# A zero-width joiner after the first character of a control string, or of one
# that already holds joiners, keeps texts apart from the marks around them.
_CONTROL = re.compile("(<|\\[)(\u200d*)(?=/?(?:s>|INST\\]|SYS))")
_ESCAPED = re.compile("(<|\\[)\u200d(\u200d*)(?=/?(?:s>|INST\\]|SYS))")
_TURN = re.compile(r"<s>(\+?)\[([^\]]*)\](.*?)</s>", re.S)


def escape(text: str) -> str:
    """Break up control strings in ``text``; ``unescape`` gives the text back."""
    return _CONTROL.sub("\\1\u200d\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub("\\1\\2", text)


def _role(role: str) -> str:
    return role.replace("%", "%25").replace("]", "%5D").replace("<", "%3C")


def _unrole(role: str) -> str:
    return role.replace("%3C", "<").replace("%5D", "]").replace("%25", "%")


def read_window(formatted: str) -> Iterator[tuple[bool, str, str, int, int]]:
    """Each turn of a formatted window: repeated or not, role, text, and the place of the escaped text."""
    for m in _TURN.finditer(formatted):
        yield m[1] == "+", _unrole(m[2]), unescape(m[3]), m.start(3), m.end(3)


def token_counter(definition: str) -> Callable[[list[str]], list[int]]:
    """Count the tokens of several texts at once."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return lambda texts: [len(x.ids) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def marked(role: str, text: str, repeated: bool = False) -> tuple[str, str, str]:
    """A turn with its marks: what comes before its escaped text, the text, and what comes after."""
    return f"<s>{'+' if repeated else ''}[{_role(role)}]", text, "</s>"


class _Window:
    """The window that is being filled, with the turns it may repeat."""

    def __init__(self, conversation, count: Callable[[list[str]], list[int]], budget: int, history: int):
        self.conversation, self.count, self.budget, self.history = conversation, count, budget, history
        self.number, self.system, self.recent = 0, None, []
        self._open()

    def _open(self) -> None:
        self.text, self.mask, self.tokens, self.turns = "", [], 0, 0

    def _write(self, role: str, text: str, size: int, repeated: bool = False) -> None:
        head, text, tail = marked(role, text, repeated)
        if role == "assistant" and not repeated:
            self.mask.append({"start": len(self.text) + len(head), "end": len(self.text) + len(head) + len(text)})
        self.text += head + text + tail
        self.tokens += size

    def _repeat(self, role: str, text: str, room: int, shorten: bool) -> tuple[str, int] | None:
        """The text and size of a repeated turn, cut to fit if it may be; None if it does not fit."""
        while (size := self.count(["".join(marked(role, text, True))])[0]) > room:
            if not shorten or not text:
                return None
            text = text[: len(text) * max(room, 0) // size]
        return text, size

    def _start_again(self, room: int) -> None:
        """Open the next window with the system turn and the latest turns, in at most ``room`` tokens."""
        self.number += 1
        self._open()
        if self.system and (found := self._repeat(*self.system, room, True)):
            self._write(self.system[0], *found, True)
        room, kept = min(self.history, room - self.tokens), []
        for role, text, size in reversed(self.recent):
            found = self._repeat(role, text, room, False) if size <= room else None
            if not found:
                break
            kept.insert(0, (role, *found))
            room -= found[1]
        for turn in kept:
            self._write(*turn, True)

    def add(self, role: str, text: str, size: int) -> Iterator[tuple]:
        if self.turns and self.tokens + size > self.budget:
            yield self.row()
            self._start_again(self.budget - size)
        self._write(role, text, size)
        self.turns += 1
        if role == "system" and self.system is None and not self.recent:
            self.system = (role, text)
        else:
            self.recent.append((role, text, size))
            while len(self.recent) > 1 and sum(t[2] for t in self.recent[1:]) >= self.history:
                self.recent.pop(0)

    def row(self) -> tuple:
        return self.conversation, self.number, self.text, self.mask, self.tokens


def _windows(batches: Iterator[pa.RecordBatch], definition: str, budget: int, history: int) -> Iterator[pa.RecordBatch]:
    count, window, done = token_counter(definition), None, []
    for batch in batches:
        for at in range(0, batch.num_rows, AT_ONCE):
            part = batch.slice(at, AT_ONCE)
            texts = [escape(t or "") for t in part["text"].to_pylist()]
            roles = [r or "" for r in part["role"].to_pylist()]
            sizes = count(["".join(marked(*turn)) for turn in zip(roles, texts)])
            for conversation, role, text, size in zip(part["conversation"].to_pylist(), roles, texts, sizes):
                if window is None or conversation != window.conversation:
                    done += [window.row()] if window else []
                    window = _Window(conversation, count, budget, history)
                done += window.add(role, text, size)
            if done:
                yield _rows(done)
                done = []
    if window:
        yield _rows([window.row()])


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    kinds = [pa.int64(), pa.int64(), pa.string(), span, pa.int64()]
    names = ["conversation", "window", "formatted", "learnt", "tokens"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def format_conversations(
    turns: DataFrame, conversation: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text",
    budget: int = BUDGET, history: int = HISTORY, tokenizer: str | None = None,
) -> DataFrame:
    """Format conversations as windows: ``conversation, window, formatted, learnt, tokens``.

    A window holds whole turns of at most ``budget`` tokens together, marks
    included, or one longer turn.  From the second on it first repeats the
    leading system turn, cut at its end where the window has no room for all of
    it, and up to ``history`` tokens of the turns before it.  ``tokens`` sums the
    sizes of the turns.  ``learnt`` lists the places
    (code points) of assistant texts that this window teaches.  Turns follow
    ``order`` (nulls first), then role and text where it ties; a null text or role is empty, and
    turns with a null conversation form one conversation.  Rows stream through
    a task, so a conversation's length is not bounded by memory, and windows
    lie in order.  ``tokenizer`` is a file's path, by default in ``TOKENIZER_DIR``.
    """
    from tidewater.llm.packing import tokenizer_json

    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    definition = turns.sparkSession.sparkContext.broadcast(tokenizer_json(path))
    named = turns.select(
        F.col(conversation).cast("long").alias("conversation"), F.col(order).alias("order"), F.col(role).alias("role"), F.col(text).alias("text")
    )
    return (
        named.repartition("conversation").sortWithinPartitions("conversation", "order", "role", "text")
        .mapInArrow(
            lambda b: _windows(b, definition.value, budget, history),
            "conversation long, window long, formatted string, learnt array<struct<start:long,end:long>>, tokens long",
        )
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, done = None, []
    for batch in batches:
        for conversation, formatted, learnt in zip(*(batch[c].to_pylist() for c in ("conversation", "formatted", "learnt"))):
            if current is None or current["conversation"] != conversation:
                done += [current] if current else []
                current = {"conversation": conversation, "n_turns": 0, "turns": sha256(), "loss_chars": 0, "loss": sha256(), "formatted_chars": 0}
            current["formatted_chars"] += len(formatted)
            for repeated, role, text, _, _ in read_window(formatted):
                if not repeated:
                    current["n_turns"] += 1
                    current["turns"].update(f"{role}\n{text}\n".encode())
            for span in learnt:
                text = unescape(formatted[span["start"] : span["end"]])
                current["loss_chars"] += len(text)
                current["loss"].update(text.encode())
        if done:
            yield _digest_rows(done)
            done = []
    if current:
        yield _digest_rows([current])


def _digest_rows(rows: list[dict]) -> pa.RecordBatch:
    columns = {
        "conversation": [r["conversation"] for r in rows], "n_turns": [r["n_turns"] for r in rows],
        "turns_sha256": [r["turns"].hexdigest() for r in rows], "loss_chars": [r["loss_chars"] for r in rows],
        "loss_sha256": [r["loss"].hexdigest() for r in rows], "formatted_chars": [r["formatted_chars"] for r in rows],
    }
    return pa.RecordBatch.from_arrays([pa.array(v, pa.string() if "sha" in k else pa.int64()) for k, v in columns.items()], list(columns))


def digests(windows: DataFrame) -> DataFrame:
    """Read formatted conversations back and sum them up, to compare them with their source.

    ``windows`` comes straight from ``format_conversations``, whose order it
    relies on.  Returns per conversation the number of turns and a digest of
    their roles and texts, repeated turns left out, the size and digest of all
    text to be learnt, and the size of the formatted windows.
    """
    return windows.mapInArrow(
        _digests, "conversation long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
