"""Map Unicode code points to scripts (writing systems)."""

from __future__ import annotations

from functools import cache

import numpy as np

# The main Unicode blocks of each script, as inclusive code point ranges.
_UNICODE_BLOCKS = {
    "latin": ((0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)),
    "greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "cyrillic": ((0x0400, 0x052F),),
    "armenian": ((0x0530, 0x058F),),
    "hebrew": ((0x0590, 0x05FF),),
    "arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "devanagari": ((0x0900, 0x097F),),
    "bengali": ((0x0980, 0x09FF),),
    "gurmukhi": ((0x0A00, 0x0A7F),),
    "gujarati": ((0x0A80, 0x0AFF),),
    "tamil": ((0x0B80, 0x0BFF),),
    "telugu": ((0x0C00, 0x0C7F),),
    "kannada": ((0x0C80, 0x0CFF),),
    "malayalam": ((0x0D00, 0x0D7F),),
    "sinhala": ((0x0D80, 0x0DFF),),
    "thai": ((0x0E00, 0x0E7F),),
    "lao": ((0x0E80, 0x0EFF),),
    "tibetan": ((0x0F00, 0x0FFF),),
    "myanmar": ((0x1000, 0x109F),),
    "georgian": ((0x10A0, 0x10FF),),
    "hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "ethiopic": ((0x1200, 0x139F),),
    "khmer": ((0x1780, 0x17FF),),
    "kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}

SCRIPTS = ("none", "other", *_UNICODE_BLOCKS)
NO_LETTER = SCRIPTS.index("none")


def get_script_ids(code_points: np.ndarray) -> np.ndarray:
    """Return each code point's index in ``SCRIPTS``; non-letters map to ``none``."""
    return _build_script_lookup()[code_points]


@cache
def _build_script_lookup() -> np.ndarray:
    table = np.full(0x110000, SCRIPTS.index("other"), np.uint8)
    for script, blocks in _UNICODE_BLOCKS.items():
        for first, last in blocks:
            table[first : last + 1] = SCRIPTS.index(script)
    table[~np.char.isalpha(np.arange(len(table), dtype=np.uint32).view("U1"))] = (
        NO_LETTER
    )
    return table
