"""Public byte-level vocabularies in tiktoken's rank format."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import tiktoken

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
# How the vocabulary's own tokenizer splits text before it merges bytes.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def read_ranks(path: str | None = None) -> bytes:
    """The rank file's content (under 1 MB), read where the job starts and sent along with its tasks.

    Without a path it is ``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoder of a rank file's content; each Python worker builds it once."""
    pairs = map(bytes.split, ranks.splitlines())
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})
