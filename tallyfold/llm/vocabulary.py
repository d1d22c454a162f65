"""Byte-level BPE vocabularies, and pre-tokenization of texts into independently encoded words."""

import base64
import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from tallyfold.llm.arrays import from_binary, to_binary

# The pre-tokenization pattern that byte-level BPE vocabularies are trained with. Merges never cross its matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
WHOLE_WORD = r"[\s\S]+"

# With SPLIT_PATTERN, tiktoken's regex engine overflows its stack on a million consecutive whitespace characters.
_MAX_SAFE_SPLIT_LENGTH = 100_000
_MAY_BEGIN_SPACE = np.isin(
    np.arange(256),
    [chr(code).encode()[0] for code in range(0x3001) if chr(code).isspace()],
)


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to token id. Lower ids merge first, and there are no special tokens."""

    ids: dict[bytes, int]

    @classmethod
    def from_ranks_file(cls, path: str | Path) -> "Vocabulary":
        """Read a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @classmethod
    def from_tokenizer_file(cls, path: str | Path) -> "Vocabulary":
        """Read a byte-level BPE file from the ``tokenizers`` library. Token ids must follow merge order."""
        tokenizer = json.loads(Path(path).read_bytes())
        model = tokenizer["model"]
        pre_tokenizer = tokenizer["pre_tokenizer"] or {}
        uses_default_split = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        if (
            not uses_default_split
            or pre_tokenizer["add_prefix_space"]
            or tokenizer["normalizer"]
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        merged_tokens = [
            "".join(pair.split(" ") if isinstance(pair, str) else pair)
            for pair in model["merges"]
        ]
        if merged_tokens != sorted(merged_tokens, key=model["vocab"].get):
            raise ValueError(f"the ids of {path} do not follow the order of its merges")
        # The format stores visible Latin-1 bytes unchanged and remaps the rest to code points starting at U+0100.
        remapped = [
            code
            for code in range(256)
            if code == ord(" ") or not chr(code).isprintable()
        ]
        char_to_byte = {
            chr(256 + remapped.index(code) if code in remapped else code): code
            for code in range(256)
        }
        return cls(
            {
                bytes(map(char_to_byte.get, token)): model["vocab"][token]
                for token in [*char_to_byte, *merged_tokens]
            }
        )

    @property
    def size(self) -> int:
        return max(self.ids.values()) + 1

    def token_bytes(self) -> pa.BinaryArray:
        """Return the bytes of each token, indexed by id, with null for unused ids."""
        id_to_token = {token_id: token for token, token_id in self.ids.items()}
        return pa.array(map(id_to_token.get, range(self.size)), pa.binary())

    def match_encoder(self, pattern: str = WHOLE_WORD) -> Callable[[str], list[int]]:
        """Build a function that BPE-encodes each match of ``pattern``. Construction is relatively expensive."""
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self.ids, special_tokens={}
        ).encode_ordinary

    def encoder(self) -> Callable[[str], list[int]]:
        """Build a function that encodes a text of any length to token ids."""
        text_encoder = self.match_encoder(SPLIT_PATTERN)
        get_word_encoder = cache(self.match_encoder)

        def encode(text: str) -> list[int]:
            if len(text) <= _MAX_SAFE_SPLIT_LENGTH:
                return text_encoder(text)
            return list(
                chain.from_iterable(
                    map(get_word_encoder(), _split_pattern_for(set(text)).findall(text))
                )
            )

        return encode


def map_phrases(
    texts: pa.Array, func: Callable[[list[str]], pa.ListArray]
) -> pa.ListArray:
    """Split texts into phrases, apply ``func`` to the distinct phrases, and concatenate the results per text.

    A phrase starts at a space that is not followed by whitespace. A ``SPLIT_PATTERN`` match always starts
    there too, so splitting or encoding by phrase is equivalent to processing the whole text.
    """
    data, offsets = from_binary(texts)
    is_boundary = np.append(data == ord(" "), True)
    is_boundary[:-2] &= ~_MAY_BEGIN_SPACE[data[1:]]
    is_boundary[offsets[offsets > 0] - 1] = False
    is_boundary[offsets] = True
    phrase_offsets = np.flatnonzero(is_boundary)
    phrases = to_binary(data, phrase_offsets).view(pa.string()).dictionary_encode()
    results = func(phrases.dictionary.to_numpy(zero_copy_only=False).tolist()).take(
        phrases.indices
    )
    return pa.ListArray.from_arrays(
        results.offsets.take(np.searchsorted(phrase_offsets, offsets)), results.values
    )


def _split_pattern_for(alphabet: set[str]) -> re.Pattern:
    """Compile ``SPLIT_PATTERN`` with its character classes expanded for the given alphabet.

    Character classes depend on the Unicode version, so tiktoken itself is used to classify the characters.
    """
    byte_vocabulary = Vocabulary({bytes([code]): code for code in range(256)})
    letters, numbers, spaces = (
        re.escape(
            bytes(
                byte_vocabulary.match_encoder(char_class)(
                    "".join(sorted(alphabet | {"a", "1", " "}))
                )
            ).decode()
        )
        for char_class in (r"\p{L}", r"\p{N}", r"\s")
    )
    word_pattern = f" ?[{letters}]+| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+"
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d|{word_pattern}|[{spaces}]+(?![^{spaces}])|[{spaces}]+"
    )


def pre_tokenize(texts: pa.Array) -> pa.ListArray:
    """Return the ``SPLIT_PATTERN`` matches in each text as dictionary-encoded strings."""

    def split_phrases(phrases: list[str]) -> pa.ListArray:
        pattern = _split_pattern_for(set("".join(phrases)))
        words = pa.array(map(pattern.findall, phrases), pa.list_(pa.string()))
        return pa.ListArray.from_arrays(words.offsets, words.values.dictionary_encode())

    return map_phrases(texts, split_phrases)


def encode_block(texts: pa.Array, encoder: Callable[[str], list[int]]) -> pa.ListArray:
    """Encode each text to token ids locally within the current task."""
    return map_phrases(
        texts, lambda phrases: pa.array(map(encoder, phrases), pa.list_(pa.int32()))
    )
