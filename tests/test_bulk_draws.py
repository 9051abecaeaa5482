"""Tests that vectorized draws over a key column match per-key MD5 hashes."""

from __future__ import annotations

from hashlib import md5

import pyarrow as pa

from kinwalk.functions import bulk_draws


def reference_hashes(keys: list[str]) -> list[int]:
    return [int(md5(key.encode()).hexdigest()[:15], 16) for key in keys]


def test_draws_match_md5_for_unicode_keys_of_any_length():
    keys = [
        prefix + char * n
        for prefix in ("", "4", "42")
        for char in "aé音\0🎵"
        for n in range(130)
    ]
    assert bulk_draws.draw_numbers(
        pa.array(["cut off", *keys])[1:]
    ).tolist() == reference_hashes(keys)
    assert not len(bulk_draws.draw_numbers(pa.array([], pa.string())))


def test_short_keys_avoid_per_key_md5_calls(monkeypatch):
    monkeypatch.delattr(bulk_draws, "md5")
    keys = [f"42|{n % 10}|3|via|{n}" for n in range(40_000)]
    assert bulk_draws.draw_numbers(pa.array(keys)).tolist() == reference_hashes(keys)
