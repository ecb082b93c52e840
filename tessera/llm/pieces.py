"""Cut texts where a tokenizer would cut them anyway, so that each distinct part is tokenized once.

Byte-pair tokenizers split a text into pre-tokens before they merge anything. A blank that is
followed by a word always begins a pre-token, other white space before a word always forms one,
and a full stop or comma after a letter begins one. Parts cut there are tokenized apart with the
same result as in their text, and natural text repeats most of them. No cut depends on another text.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Distinct parts whose results a Python worker remembers.
REMEMBERED = 400_000

# First bytes of characters before which no cut is made: ASCII controls and blanks, and the lead
# bytes of those UTF-8 characters that include other white space.
_NO_CUT = np.zeros(256, dtype=bool)
_NO_CUT[:33] = True
_NO_CUT[[0xC2, 0xE1, 0xE2, 0xE3]] = True
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True
_STOP = np.zeros(256, dtype=bool)
_STOP[list(b".,;:!?")] = True


@functools.lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The tokenizer stored at ``path`` (a ``tokenizers`` JSON file), once per process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_ids(tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


@functools.lru_cache(maxsize=4)
def cuts_hold(path: str) -> bool:
    """Whether this tokenizer treats the parts of a probing text as it treats the whole text."""
    tokenizer = load_tokenizer(path)
    probe = "It's 12 apples, she said.\nThen \n two  more\tcame   'round - été  x 9:30\r\n\r\nEnd. "
    parts = cut_texts(pa.array([probe]))[0].to_pylist()
    return encode_ids(tokenizer, probe) == [i for part in parts for i in encode_ids(tokenizer, part)]


def cut_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All parts of all texts in order, and the number of parts of each text (null: none)."""
    texts = pa.concat_arrays([texts.cast(pa.large_string())]).fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or ends[-1] == ends[0]:
        return pa.array([], pa.large_string()), np.zeros(len(texts), dtype=np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[: ends[-1]]
    wordlike = ~_NO_CUT[raw]
    wordlike[ends[ends < len(raw)]] = False  # what begins another text follows nothing
    last_blank = np.flatnonzero(_BLANK[raw[:-1]] & wordlike[1:])
    cut = np.zeros(len(raw) + 1, dtype=bool)
    cut[last_blank] = True
    cut[last_blank[raw[last_blank] != 32] + 1] = True
    cut[1:-1] |= _LETTER[raw[:-1]] & _STOP[raw[1:]]
    cut[: ends[0]] = False
    cut[ends] = True
    edges = np.flatnonzero(cut).astype(np.int64)
    parts = pa.Array.from_buffers(pa.large_string(), len(edges) - 1, [None, pa.py_buffer(edges), data])
    return parts, np.diff(np.searchsorted(edges, ends))


def per_distinct(parts: pa.Array, known: dict, compute: Callable[[list[str]], list]) -> tuple[np.ndarray, list]:
    """The distinct part of every part, by number, and the result for each distinct part.

    ``known`` carries results from earlier batches; ``compute`` gets the parts not in it.
    """
    coded = parts.dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    results = [known.get(part) for part in distinct]
    new = [i for i, result in enumerate(results) if result is None]
    if new:
        found = compute([distinct[i] for i in new])
        room = max(0, REMEMBERED - len(known))
        known.update(zip([distinct[i] for i in new[:room]], found))
        for i, result in zip(new, found):
            results[i] = result
    return coded.indices.to_numpy(zero_copy_only=False), results


def has_special(tokenizer, texts: pa.Array) -> np.ndarray:
    """Texts that hold the string of an added token; such a token may end a run of blanks early."""
    found = np.zeros(len(texts), dtype=bool)
    for token in tokenizer.get_added_tokens_decoder().values():
        hits = pc.match_substring(texts, token.content, ignore_case=token.normalized)
        found |= hits.fill_null(False).to_numpy(zero_copy_only=False)
    return found
