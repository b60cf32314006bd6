"""Resolve paths to tokenizer files."""

import os
from pathlib import Path


def vocabulary_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``.

    Only the driver reads the file; the lookup tables built from it are serialized with the tasks.
    """
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return Path(directory, name)
