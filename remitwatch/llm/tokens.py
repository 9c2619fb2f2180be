"""A picklable tokenizer for use on executors, loaded from the `tokenizers` library's JSON format."""

import json
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from remitwatch.llm.texts import STARTS_CHARACTER, sizes_to_bounds

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Regex the byte-level pre-tokenizer uses to split text before applying BPE merges.
_PRE_TOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def _merge_ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE model with ids in merge order; otherwise return None."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported_options += [
        definition.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        return None
    # The file stores printable bytes as themselves and maps the rest to code points starting at 256.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    non_printable = sorted(set(range(256)) - set(printable))
    char_to_byte = {chr(value): value for value in printable} | {
        chr(256 + i): value for i, value in enumerate(non_printable)
    }
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    vocab = model["vocab"]
    if not char_to_byte.keys() <= vocab.keys() or merged_tokens != sorted(
        set(merged_tokens), key=vocab.get
    ):
        return None
    return {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in (*char_to_byte, *merged_tokens)
    }


@dataclass(frozen=True)
class Encoder:
    """Encodes whole texts like `tokenizers`, without adding special tokens, truncating or padding.

    Plain byte-level BPE uses `tiktoken`, which produces the same ids four times as fast. Falls back to
    `tokenizers` for other model types and for texts that contain a special token or that `tiktoken` rejects.
    """

    definition: str
    ranks: dict[bytes, int] | None
    special_texts: tuple[str, ...]

    @classmethod
    def load(cls, path: str | None = None) -> "Encoder":
        """Load a tokenizer from a local file, defaulting to `DEFAULT_TOKENIZER_FILE` in ``$TOKENIZER_DIR``."""
        raw_json = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        ).read_text(encoding="utf-8")
        definition = json.loads(raw_json)
        return cls(
            raw_json,
            _merge_ranks(definition),
            tuple(token["content"] for token in definition["added_tokens"]),
        )

    def __reduce__(self) -> tuple:
        return Encoder, (self.definition, self.ranks, self.special_texts)

    def ids(self, text: str) -> np.ndarray:
        """Return the token ids of ``text`` as a little-endian uint32 array."""
        ids = self._byte_level_ids(text)
        return np.asarray(
            (
                self._general.encode(text, add_special_tokens=False).ids
                if ids is None
                else ids
            ),
            "<u4",
        )

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return token start and end offsets in code points. A character split across tokens is in each one's span."""
        ids = self._byte_level_ids(text)
        if ids is None:
            offsets = np.array(
                self._general.encode(text, add_special_tokens=False).offsets, np.int64
            ).reshape(-1, 2)
            return offsets[:, 0], offsets[:, 1]
        byte_bounds = sizes_to_bounds(self._token_bytes[ids])
        if text.isascii():
            return byte_bounds[:-1], byte_bounds[1:]
        cumulative_chars = np.cumsum(
            STARTS_CHARACTER.take(np.frombuffer(text.encode(), np.uint8))
        )
        return (
            cumulative_chars[byte_bounds[:-1]] - 1,
            cumulative_chars[byte_bounds[1:] - 1],
        )

    def _byte_level_ids(self, text: str) -> np.ndarray | None:
        if self.ranks is None or any(
            special_token in text for special_token in self.special_texts
        ):
            return None
        try:
            return self._byte_level.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # tiktoken's regex engine fails on runs of about a million characters of the same class.
            return None

    @cached_property
    def _byte_level(self) -> tiktoken.Encoding:
        placeholder_tokens = {"<|unused|>": max(self.ranks.values()) + 1}
        return tiktoken.Encoding(
            "byte-level",
            pat_str=_PRE_TOKENIZER_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=placeholder_tokens,
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        sizes = np.zeros(max(self.ranks.values()) + 1, np.int64)
        sizes[list(self.ranks.values())] = list(map(len, self.ranks))
        return sizes

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer
