"""Format, parse, tokenize and decode chat turns."""

import base64
import os
import re
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import tiktoken

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex for the byte-level BPE rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Encode very long words or whitespace runs in chunks to avoid a stack overflow in SPLIT_PATTERN.
_LONG_RUN_PATTERN = re.compile(r"(\S{1000}|\s{1000})")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)

Turn = tuple[str, str]


@dataclass(frozen=True)
class ChatTemplate:
    r"""Chat turn format: ``open_role``, the role, ``close_role``, the text and ``end_turn``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of each control string: ``</s>`` becomes ``<\/s>``. ``reserved`` lists additional
    strings to escape. The loss mask covers the text of turns whose role is in ``loss_roles``, plus
    their end-of-turn marker if ``loss_on_end`` is set.
    """

    open_role: str = "[ROLE]"
    close_role: str = "[/ROLE]"
    end_turn: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_end: bool = False

    def __post_init__(self):
        control_strings = (*self.markers, *self.reserved)
        first_chars = {control[:1] for control in control_strings}
        if len(set(self.markers)) < 3 or any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in control_strings
        ):
            raise ValueError(
                "control strings must differ, have two characters or more and no backslash, "
                "and hold the first character of any of them only at their start"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.open_role, self.close_role, self.end_turn

    def escape(self, text: str) -> str:
        escaped = text.replace("\\", "\\\\")
        return self._control.sub(
            lambda match: f"{match[0][0]}\\{match[0][1:]}", escaped
        )

    def unescape(self, text: str) -> str:
        return _ESCAPE_PATTERN.sub(r"\1", text)

    def parse(self, conversation: str) -> list[Turn]:
        """Parse a formatted conversation into ``(role, text)`` turns."""
        pattern = "(.*?)".join(map(re.escape, self.markers))
        turns = re.findall(pattern, conversation, re.DOTALL)
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]

    @cached_property
    def _control(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, (*self.markers, *self.reserved))))


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a byte-level BPE rank file, by default from the ``$TOKENIZER_DIR`` directory."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("name a vocabulary file, or set TOKENIZER_DIR")
        path = Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    entries = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in entries}


class TurnCodec:
    """Chat turn tokenizer. Appends the three template markers to the vocab as special tokens."""

    def __init__(self, ranks: dict[bytes, int], template: ChatTemplate):
        self.template = template
        first_special_id = max(ranks.values()) + 1
        self._marker_ids = range(first_special_id, first_special_id + 3)
        self._encoding = tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=dict(zip(template.markers, self._marker_ids)),
        )

    def encode(self, turn: Turn) -> tuple[list[int], list[bool]]:
        """Return the token ids and loss mask for a turn."""
        role, text = turn
        open_role, close_role, end_turn = self._marker_ids
        header = [open_role, *self._ordinary(role), close_role]
        body = self._ordinary(text)
        in_loss = role in self.template.loss_roles
        mask = (
            [False] * len(header)
            + [in_loss] * len(body)
            + [in_loss and self.template.loss_on_end]
        )
        return [*header, *body, end_turn], mask

    def decode(self, tokens: list[int]) -> str:
        return self._encoding.decode(tokens)

    def _ordinary(self, text: str) -> list[int]:
        tokens = []
        for chunk in _LONG_RUN_PATTERN.split(self.template.escape(text)):
            tokens += self._encoding.encode_ordinary(chunk)
        return tokens
