"""Path resolution for tokenizer files."""

from __future__ import annotations

import os


def vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path to ``filename`` in ``directory`` (default: ``$TOKENIZER_DIR``). Executors never open the file."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)
