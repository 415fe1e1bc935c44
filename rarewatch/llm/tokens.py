"""Token ids of whole texts, and the byte code that stores them.

Ids are coded with one to four data bytes each. Two bits per id name the number of bytes; four ids
share one control byte, and the control bytes of a text stand apart from its data bytes. Texts are
encoded, coded and decoded many at a time, in a few numpy calls however many words they have.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

if TYPE_CHECKING:
    from tokenizers import Tokenizer

# By byte: letter A-Z or a-z, white space, other ASCII, part of another character. Control characters 1C-1F aren't
# white space to the tokenizers.
LETTER, BLANK, SIGN, WIDE = range(4)
KIND = np.array([LETTER if chr(b).isalpha() else BLANK if b in b" \t\n\v\f\r" else SIGN for b in range(128)] + [WIDE] * 128, np.uint8)
# By the kinds of two neighbours: whether a piece of text ends between them.
ENDS_PIECE = np.array([[b in (BLANK, SIGN) if a == LETTER else b == BLANK and a != BLANK for b in range(4)] for a in range(4)]).ravel()
# Letters that a tokenizer changes one by one, whatever stands beside them, as a regular expression lists them.
LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
# A task remembers the ids of pieces up to this many characters, about 350 MB with their ids.
REMEMBERED_CHARS = 12_000_000

# By number of further bytes: which of an id's four bytes are stored.
STORED_BYTES = np.tri(4, dtype=bool)
SHIFTS = np.array([0, 2, 4, 6], np.uint8)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in the folder, which defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def _opened(path: str) -> tuple:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer, {}, [0], _seen_by_model(tokenizer)


def _seen_by_model(tokenizer: Tokenizer) -> dict[int, str]:
    """What the tokenizer makes of each Latin letter, and of a blank in front of a word, before its model sees them."""

    def seen(text: str) -> str:
        normal = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        return "".join(part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normal))

    letters = {ord(c): seen(c) for c in map(chr, range(256)) if re.fullmatch(f"[{LATIN}]", c)}
    return letters | {ord(" "): seen(" a").removesuffix(seen("a"))}


def _encode_pieces(pieces: list[str], path: str) -> Iterator[bytes]:
    """The ids of each piece.

    Most pieces are one word of Latin letters, perhaps after a blank. The tokenizer hands such a word to its model whole, with each
    character changed in a fixed way. So these words go straight to the model, without the costly search for words in them.
    """
    tokenizer, _, _, seen = _opened(path)
    is_word = pc.match_substring_regex(pa.array(pieces, pa.string()), f"^ ?[{LATIN}]+$").to_pylist()
    others = iter(tokenizer.encode_batch_fast([piece for piece, word in zip(pieces, is_word) if not word], add_special_tokens=False))
    tokenize = tokenizer.model.tokenize
    for piece, word in zip(pieces, is_word):
        yield array("I", [token.id for token in tokenize(piece.translate(seen))] if word else next(others).ids).tobytes()


def _pieces(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """The texts cut into pieces, and the number of pieces up to the end of each text.

    White space in front of a word stays with it. Neither kind of tokenizer used here joins text across the
    end of a run of letters, or across the start of a white-space run.
    """
    texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    chars = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    kind = KIND[chars]
    starts = np.zeros(len(chars) + 1, bool)
    starts[1:-1] = ENDS_PIECE[kind[:-1] << 2 | kind[1:]]
    # White space may also begin with a character of several bytes: U+0085, U+00A0, U+1680, U+2000 to U+205F, U+3000.
    after = np.flatnonzero((kind[:-1] == WIDE) & (kind[1:] == BLANK)) + 1
    third, second = chars[after - 3], chars[after - 2]
    blank = (second == 0xC2) | (third == 0xE1) & (second == 0x9A) | (third == 0xE2) & (second <= 0x81) | (third == 0xE3) & (second == 0x80)
    starts[after[blank]] = False
    starts[offsets] = True
    starts[-1] = False
    first = np.flatnonzero(starts)
    pieces = pa.StringArray.from_buffers(len(first), pa.py_buffer(np.append(first, len(chars)).astype(np.int32)), pa.py_buffer(chars))
    return pieces, np.searchsorted(first, offsets[1:])


def encode_texts(texts: pa.StringArray, path: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, each with the end id after it, and the number of ids of each text.

    Each piece is encoded once and then looked up.
    """
    _, known, chars, _ = _opened(path)
    pieces, ends = _pieces(texts)
    coded = pieces.dictionary_encode()
    every = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    if chars[0] > REMEMBERED_CHARS:
        known.clear()
        chars[0] = 0
    new = [piece for piece in every if piece not in known]
    known.update(zip(new, _encode_pieces(new, path)))
    chars[0] += sum(map(len, new))
    ids = [*map(known.__getitem__, every), array("I", [end_id]).tobytes()]
    sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    order = np.insert(coded.indices.to_numpy(), ends, len(every))
    n = sizes[order]
    upto = np.cumsum(n)
    places = np.arange(n.sum()) + np.repeat((np.cumsum(sizes) - sizes)[order] - upto + n, n)
    return np.frombuffer(b"".join(ids), "<u4")[places], np.diff(upto[ends + np.arange(len(ends))], prepend=0)


def binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """The data cut into values of the given numbers of bytes."""
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def _bytes(values: pa.BinaryArray) -> np.ndarray:
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32)
    return np.frombuffer(data or b"", np.uint8)[offsets[values.offset] : offsets[values.offset + len(values)]]


def _width(more: np.ndarray) -> int:
    """The bytes of the narrowest number type that holds all ids with these numbers of further bytes."""
    return 1 << int(more.max(initial=0)).bit_length()


def _coded_places(sizes: np.ndarray) -> np.ndarray:
    """Where the ids of texts are when each text begins with a control byte of its own."""
    room = (sizes + 3) // 4 * 4
    return np.arange(sizes.sum()) + np.repeat(np.cumsum(room) - room - np.cumsum(sizes) + sizes, sizes)


def pack_texts(ids: np.ndarray, sizes: np.ndarray) -> tuple[pa.BinaryArray, pa.BinaryArray]:
    """Control bytes and data bytes of each text, from the unsigned 32-bit ids of all and their number in each."""
    more = (ids > 0xFF).astype(np.uint8) + (ids > 0xFFFF) + (ids > 0xFFFFFF)
    controls = (sizes + 3) // 4
    four = np.zeros(controls.sum() * 4, np.uint8)
    four[_coded_places(sizes)] = more
    four = four.reshape(-1, 4) << SHIFTS
    upto = np.append(0, np.cumsum(more + np.int64(1)))
    ends = np.cumsum(sizes)
    width = _width(more)
    data = ids.astype(f"<u{width}").view(np.uint8).reshape(-1, width)[STORED_BYTES[:, :width][more]]
    return binary_array(four[:, 0] | four[:, 1] | four[:, 2] | four[:, 3], controls), binary_array(data, upto[ends] - upto[ends - sizes])


def unpack_texts(control: pa.BinaryArray, data: pa.BinaryArray, sizes: np.ndarray) -> np.ndarray:
    """The ids of all texts that pack_texts coded."""
    more = (_bytes(control)[:, None] >> SHIFTS & 3).ravel()[_coded_places(sizes)]
    width = _width(more)
    out = np.zeros((len(more), width), np.uint8)
    out[STORED_BYTES[:, :width][more]] = _bytes(data)
    return out.view(f"<u{width}").ravel().astype("<u4")


def distinct_ids(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids of all texts in ascending order, text by text, their uses in the text, and their number in each text."""
    # Text and id share one number, which is sorted faster if it fits 32 bits.
    bits = int(ids.max(initial=0)).bit_length()
    number = np.uint32 if bits + len(sizes).bit_length() <= 32 else np.uint64
    keys = np.repeat(np.arange(len(sizes), dtype=number) << number(bits), sizes) | ids.astype(number)
    keys.sort()
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    text, found = (x.astype(np.int64) for x in (keys[first] >> number(bits), keys[first] & number((1 << bits) - 1)))
    return found, np.diff(first, append=len(keys)), np.bincount(text, minlength=len(sizes))


def pack_ids(ids: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of one text's ids."""
    control, data = pack_texts(ids, np.array([len(ids)]))
    return control[0].as_py(), data[0].as_py()


def unpack_ids(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The n ids that pack_ids coded."""
    return unpack_texts(pa.array([control], pa.binary()), pa.array([data], pa.binary()), np.array([n]))
