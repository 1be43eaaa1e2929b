"""Words of UTF-8 texts: runs of digits, letters and all characters beyond ASCII, with A-Z as a-z."""

from __future__ import annotations

from collections.abc import Iterator

#: Bytes of a text whose words are held at a time; the next gap between words ends them.
BLOCK = 1 << 18


def _plain(code: int) -> int:
    if 65 <= code <= 90:
        return code + 32
    return code if 48 <= code <= 57 or 97 <= code <= 122 or code >= 128 else 32


_PLAIN = bytes(map(_plain, range(256)))


def word_blocks(text: bytes | None) -> Iterator[list[bytes]]:
    """The words of a whole text in order, in lists of bounded length; null has none."""
    plain, start = (text or b"").translate(_PLAIN), 0
    while start < len(plain):
        end = plain.find(b" ", start + BLOCK)
        end = len(plain) if end < 0 else end
        yield plain[start:end].split()
        start = end
