"""Locate public tokenizer files. They are read on the driver and shipped to executors with the tasks."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read the file at ``path``, or ``default_name`` in the ``TOKENIZER_DIR`` directory if no path is given."""
    if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"name a tokenizer's file, or set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {default_name}"
        )
    return Path(
        path or os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], default_name)
    ).read_bytes()
