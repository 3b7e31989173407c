"""Compressed lengths of text windows under zstandard dictionaries.

A window that shares words with a dictionary's content compresses to fewer
bytes with it, so comparing the lengths under two or more dictionaries tells
which content the window resembles.
"""

from __future__ import annotations

from collections.abc import Iterator

import zstandard


def windows(data: bytes, size: int) -> Iterator[bytes]:
    """All of ``data`` in consecutive windows of at most ``size`` bytes, cut before a space where there is one."""
    start = 0
    while start < len(data):
        end = start + size
        if end < len(data):
            space = data.rfind(b" ", start + 1, end)
            end = space if space > 0 else end
        yield data[start:end]
        start = end


def compressor(content: bytes, window_size: int, search_log: int = 4) -> zstandard.ZstdCompressor:
    """A compressor for windows of ``window_size`` bytes with ``content`` as its raw dictionary.

    The frame holds neither size nor checksum nor dictionary id: lengths then
    differ only by what the dictionary explains.
    """
    params = zstandard.ZstdCompressionParameters.from_level(
        3,
        source_size=window_size,
        dict_size=len(content),
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=4,
        hash_log=17,
        chain_log=17,
        search_log=search_log,
        window_log=18,
        write_content_size=False,
        write_checksum=False,
        write_dict_id=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    if content:
        dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
