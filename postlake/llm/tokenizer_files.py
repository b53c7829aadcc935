"""Loading of tokenizer files inside tasks.

`TOKENIZER_DIR` names the folder of tokenizer files, which every machine holds.  Threads
of the tokenizer library are off: Spark already runs one task per core.
"""

import functools
import json
import os


def tokenizer_file(name: str) -> str:
    """Path of a file in the folder that `TOKENIZER_DIR` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenizer_json(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        return json.load(file)


@functools.lru_cache(1)
def load_tokenizer(path: str):
    """The library's tokenizer for a file, without truncation and padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
