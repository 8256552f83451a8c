"""Letter and digit words of texts: the bytes of a word are ASCII letters, digits and all of other scripts."""

from __future__ import annotations

# A to Z become small, every other ASCII byte that isn't a letter or digit becomes a space.
_FOLDED = bytes((b + 32 if 65 <= b <= 90 else b) if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def folded(text: str | bytes | None) -> bytes:
    """UTF-8 text in which only spaces part the words; NULL is empty."""
    return ((text.encode() if isinstance(text, str) else text) or b"").translate(_FOLDED)
