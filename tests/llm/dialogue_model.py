"""Pure-Python reference implementation of conversation repair using exhaustive search."""

import re
from hashlib import sha256
from itertools import pairwise

ROLES = ("user", "assistant")


def find_faults(turns):
    for i, (role, text) in enumerate(turns):
        stripped = text.strip(" \t\n\v\f\r")
        if not stripped:
            yield "blank"
        elif (role, text) in turns[:i]:
            yield "duplicate"
        else:
            yield None if stripped[-1] in ".!?" else "truncated"


def find_min_cost_repair(turns, faults):
    """Return ``(cost, audit, repaired_turns)`` for the minimum-cost repair.

    Each step keeps only the best partial repair for each sequence of role initials.
    """

    def select_best_by_initials(repairs):
        best = {}
        for repair in sorted(repairs):
            initials = "".join(role[:1] or "?" for role, _ in repair[2])
            if re.fullmatch("s?(ua)*u?", initials):
                best.setdefault(initials, repair)
        return best

    def expand_insertions(repairs):
        for cost, audit, repaired in repairs:
            for roles in ((), ROLES[:1], ROLES[1:], ROLES, ROLES[::-1]):
                inserted = [(role, "") for role in roles]
                yield cost + 2 * len(roles), audit + "I" * len(
                    roles
                ), repaired + inserted

    def expand_edits(repairs, role, text, fault):
        for cost, audit, repaired in expand_insertions(repairs):
            yield cost + 3, audit + "D", repaired
            if fault not in ("blank", "duplicate"):
                cost += fault == "truncated"
                yield cost, audit + "K", [*repaired, (role, text)]
                yield from (
                    (cost + 2, audit + "R", [*repaired, (new_role, text)])
                    for new_role in ROLES
                )

    repairs = [(0, "", [])]
    for turn, fault in zip(turns, faults):
        repairs = select_best_by_initials(expand_edits(repairs, *turn, fault)).values()
    final_repairs = select_best_by_initials(expand_insertions(repairs))
    return min(
        repair
        for initials, repair in final_repairs.items()
        if re.fullmatch("(s?(ua)+)?", initials)
    )


def build_report(rows):
    """Build one conversation's report, excluding its ID, from ``(turn, role, text)`` rows."""
    rows = sorted((n is not None, n, role or "", text or "") for n, role, text in rows)
    turns = [row[2:] for row in rows]
    turn_numbers = {row[1] for row in rows} - {None}
    faults = list(find_faults(turns))
    cost, audit, repaired = find_min_cost_repair(turns, faults)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)),
        cost,
        audit,
        sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )
