"""How many tokens a byte-level BPE vocabulary gives each text, without keeping the tokens."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from infolens.llm.word_hashes import chunks

# Byte-level vocabularies split a text before every space that follows another character than
# white space, whatever stands around it, and no special token contains a space. So the
# counts of both sides add up there.
SAFE_BOUNDARY = re.compile(r"(?<=\S)(?=\x20)")
SPACE_AFTER_SPACE = re.compile(r"\s\x20|\A\x20|\0")

# Counts of this many pieces are remembered in a task.
KNOWN_PIECES = 500_000


def pieces(text: str) -> list[str]:
    """The text cut at its safe boundaries."""
    if SPACE_AFTER_SPACE.search(text):
        return SAFE_BOUNDARY.split(text)
    return text.replace(" ", "\0 ").split("\0")  # the same, but several times faster


def token_counter(tokenizer: str, known_pieces: int = KNOWN_PIECES) -> Callable[[Column], Column]:
    """A column function: text to its number of tokens (long); null and empty texts have none.

    ``tokenizer`` is the content of a tokenizer file in JSON, of a byte-level BPE that puts no
    space in front of a text. Strings of special tokens inside a text count as these tokens; none
    are added around it, and nothing is cut off.

    Only texts go to the Python workers and only lengths come back. Batches have about equal bytes.
    Each text is cut at its safe boundaries, and a piece that occurs again is not encoded again.
    """
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps every core busy
        from tokenizers import Tokenizer

        encoder = Tokenizer.from_str(tokenizer)
        encoder.no_truncation()
        encoder.no_padding()
        known: dict[str, int] = {}
        for column in columns:
            found = []
            for batch in chunks(iter([pa.record_batch([column], ["text"])]), 0):
                cut = [pieces(t) if t else [] for t in batch.column(0).to_pylist()]
                if len(known) > known_pieces:
                    known.clear()
                new = list({p for ps in cut for p in ps if p not in known})
                encoded = encoder.encode_batch_fast(new, add_special_tokens=False)
                known.update(zip(new, map(len, encoded)))
                found += [sum(map(known.__getitem__, ps)) for ps in cut]
            yield pa.array(np.array(found, np.int64))

    # Types by value: the function travels to the workers without this module's names.
    count.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(count, "long")
