"""Naive reference implementations of fingerprinting, spelling grouping and conversation repair."""

from __future__ import annotations

import hashlib
import heapq
import math
import re
from collections import defaultdict
from itertools import combinations, groupby, pairwise


def fingerprint(text: str | None) -> str:
    data = (text or "").encode()
    padded, counts = b"\xff" * 4 + data, [0] * 256
    for end in range(4, len(padded)):
        for salt, (near_lag, far_lag) in enumerate(combinations(range(1, 5), 2), 1):
            key = (
                int.from_bytes(
                    [salt, padded[end - far_lag], padded[end - near_lag], padded[end]]
                )
                * 0x85EBCA6B
                % 2**32
            )
            counts[(key ^ key >> 13) * 0xC2B2AE35 % 2**32 >> 24] += 1
    q1, q2, q3 = (sorted(counts)[rank] for rank in (63, 127, 191))
    checksum = sum(bucket * count for bucket, count in enumerate(counts, 1)) % 251
    header = [
        checksum,
        int(4 * math.log2(len(data) + 1)),
        15 * q1 // max(q3, 1),
        15 * q2 // max(q3, 1),
    ]
    body = "".join(str((count > q1) + (count > q2) + (count > q3)) for count in counts)
    return f"{bytes(header).hex()}{int(body, 4):0128x}"


def likeness(left: str, right: str) -> float:
    def code_distance(a: int, b: int) -> int:
        return 6 if abs(a - b) == 3 else abs(a - b)

    checksum_diff, *header_diffs = (
        abs(a - b) for a, b in zip(bytes.fromhex(left[:8]), bytes.fromhex(right[:8]))
    )
    codes_a, codes_b = (
        [int(digest[8:], 16) >> 2 * bucket & 3 for bucket in range(256)]
        for digest in (left, right)
    )
    distance = (
        (checksum_diff > 0)
        + sum(8 * diff - 7 for diff in header_diffs if diff)
        + sum(map(code_distance, codes_a, codes_b))
    )
    random_baseline = (
        sum(
            codes_a.count(a) * codes_b.count(b) * code_distance(a, b)
            for a in range(4)
            for b in range(4)
        )
        / 256
    )
    return 1 - min(distance / max(random_baseline, 1), 1)


def is_one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    prefix_len = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and b[prefix_len + 1 :] == (
        a[prefix_len + 1 :] if len(a) == len(b) else a[prefix_len:]
    )


def spelling_groups(
    counts: dict[str, int], candidates=None, dominance: float = 2
) -> list[tuple]:
    """Return `(word, form, root, n, n_near, form_n)` rows, comparing `candidates` or, by default, all word pairs."""
    neighbors = defaultdict(set)
    preferred_forms = {}
    rows = []
    for a, b in combinations(counts, 2) if candidates is None else candidates:
        if is_one_edit_apart(a, b):
            neighbors[a].add(b)
            neighbors[b].add(a)
    for word, variants in neighbors.items():
        most_frequent = min(variants, key=lambda variant: (-counts[variant], variant))
        if counts[most_frequent] >= dominance * counts[word]:
            preferred_forms[word] = most_frequent
    for word, n in counts.items():
        root = word
        while root in preferred_forms:
            root = preferred_forms[root]
        rows.append(
            (
                word,
                preferred_forms.get(word),
                root,
                n,
                len(neighbors[word]),
                counts.get(preferred_forms.get(word)),
            )
        )
    return rows


def find_min_cost_edits(
    messages: list[tuple], rerole=2, delete=3, insert=2, truncated=1
) -> tuple[int, str, tuple]:
    """Repair `(role, text, fault)` rows by uniform-cost search, breaking ties by audit string.

    Return the cost, the audit string and the repaired `(role, text)` rows.
    """
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, n_consumed, repaired = heapq.heappop(queue)
        role_codes = "".join(role[:1] or "?" for role, _ in repaired)
        if n_consumed == len(messages) and re.fullmatch("(s?(ua)+)?", role_codes):
            return cost, audit, repaired
        if (n_consumed, role_codes[-1:]) in visited or not re.fullmatch(
            "s?(ua)*u?", role_codes
        ):
            continue
        visited.add((n_consumed, role_codes[-1:]))
        transitions = [("I", insert, [(role, "")]) for role in ("user", "assistant")]
        for role, text, fault in messages[n_consumed : n_consumed + 1]:
            transitions.append(("D", delete, []))
            if fault not in ("blank", "duplicate"):
                penalty = truncated * (fault == "truncated")
                transitions.append(("K", penalty, [(role, text)]))
                transitions += [
                    ("R", rerole + penalty, [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit, edit_cost, rows in transitions:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + edit,
                    n_consumed + (edit != "I"),
                    (*repaired, *rows),
                ),
            )


def repaired_conversations(rows: list[tuple], **costs: int) -> dict:
    """Repair `(conv_id, turn, role, text)` rows and map each `conv_id` to its report columns and messages."""
    results = {}
    for conv_id, conv_rows in groupby(
        sorted(rows, key=lambda row: repr(row[0])), lambda row: row[0]
    ):
        conv_rows = sorted(
            (turn is not None, turn or 0, role or "", text or "")
            for _, turn, role, text in conv_rows
        )
        messages, seen = [], set()
        for *_, role, text in conv_rows:
            last_char = text.rstrip(" \t\n\v\f\r")[-1:]
            faults = {
                "blank": not last_char,
                "duplicate": (role, text) in seen,
                "truncated": last_char not in ".!?",
            }
            messages.append(
                (
                    role,
                    text,
                    next(
                        (fault for fault, detected in faults.items() if detected), None
                    ),
                )
            )
            seen.add((role, text))
        turns = {turn for has_turn, turn, *_ in conv_rows if has_turn}
        n_missing_turns = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        faults = [
            sum(message[2] == fault for message in messages)
            for fault in ("blank", "duplicate", "truncated")
        ]
        n_invalid_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(messages)
        )
        cost, audit, repaired = find_min_cost_edits(messages, **costs)
        results[conv_id] = (
            n_missing_turns,
            *faults,
            n_invalid_transitions,
            cost,
            audit,
        ), repaired
    return results


def transcript_digest(messages: tuple) -> str:
    return hashlib.sha256(
        "\n".join(f"{role}:{text}" for role, text in messages).encode()
    ).hexdigest()
