"""Read the rank files of public byte-level tokenizers."""

import base64
import os
from pathlib import Path

from creditloom.errors import CreditloomError


def get_rank_file_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a rank file in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise CreditloomError(
            f"name the folder that holds {name}, or set TOKENIZER_DIR"
        )
    return Path(directory) / name


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Load a token-to-rank mapping from a file with one Base64-encoded token and its rank per line.

    The file is read on the driver and its contents are serialised with the tasks, so executors need no copy.
    """
    lines = (line.split() for line in Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise CreditloomError(
            f"{path} is no byte-level vocabulary: it lacks some of the 256 single bytes"
        )
    return ranks
