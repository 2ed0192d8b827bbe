"""Chat template for encoding conversation turns as tokens and decoding them again.

A turn is formatted as ``<|im_start|>role\\ntext<|im_end|>\\n``. Every ``<|`` in the text is escaped by inserting
a backslash between the two characters, even if backslashes are already there, and the role is percent-encoded.
Content therefore cannot inject a turn into the tokens or the formatted text, and escaping is always reversible.
"""

import base64
import re
from urllib.parse import quote, unquote

import numpy as np
import tiktoken

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
LOSS_ROLE = "assistant"
# Pre-tokenization pattern that byte-level BPE vocabularies apply before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Matching that pattern overflows on about a million consecutive spaces, so long texts are encoded in chunks.
_CHUNK_CHARS = 100_000
_TURN_PATTERN = re.compile(
    rf"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)


def escape(text: str) -> str:
    """Escape the text so that it contains no special-token strings."""
    return re.sub(r"<(?=\\*\|)", r"<\\", text)


def unescape(text: str) -> str:
    """Reverse :func:`escape`."""
    return re.sub(r"<\\(?=\\*\|)", "<", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into ``(role, text)`` pairs."""
    return [
        (unquote(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


class ChatTokenizer:
    """A byte-level BPE tokenizer built from a ranks file's contents, with the two turn markers as special tokens."""

    def __init__(self, ranks: bytes) -> None:
        mergeable_ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks.splitlines())
        }
        special_tokens = {
            token: token_id
            for token_id, token in enumerate(
                (TURN_START, TURN_END), max(mergeable_ranks.values()) + 1
            )
        }
        self._encoding = tiktoken.Encoding(
            "chat",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=mergeable_ranks,
            special_tokens=special_tokens,
        )
        self._start, self._closing = special_tokens[TURN_START], [
            special_tokens[TURN_END],
            *self._encode("\n"),
        ]

    def encode_turn(
        self, role: str, text: str, learn_end: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a turn's token ids and loss mask.

        The loss applies to an assistant's text and, if ``learn_end`` is set, to its end marker.
        """
        header_ids = [self._start, *self._encode(quote(role, safe="") + "\n")]
        body_ids = self._encode(escape(text))
        token_ids = np.array(header_ids + body_ids + self._closing, np.int32)
        loss_mask = np.zeros(len(token_ids), bool)
        loss_mask[len(header_ids) : len(header_ids) + len(body_ids) + learn_end] = (
            role == LOSS_ROLE
        )
        return token_ids, loss_mask

    def decode(self, token_ids: np.ndarray) -> str:
        """Decode token ids to text, including special tokens."""
        return self._encoding.decode(token_ids.tolist())

    def _encode(self, text: str) -> list[int]:
        token_ids = []
        for start in range(0, len(text), _CHUNK_CHARS):
            token_ids += self._encoding.encode_ordinary(
                text[start : start + _CHUNK_CHARS]
            )
        return token_ids
