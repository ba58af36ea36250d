"""Cheapest edits that give a conversation its order of roles, by tables of whole blocks of turns.

Costs to go for the four states of the role order differ by a bounded amount, so few
vectors exist once the least is taken out.  What a block of three turns makes of each
of them is worked out beforehand; a conversation is then read one block at a time, from
its end.  Going forward again, a block is expanded from the costs after it, which tells
of several cheapest edits the one that sorts first.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5
#: What the turns so far end with: nothing, a system turn, a user turn or an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that a new or renamed turn must have in each state, which is also the next state.
NEXT = (USER, USER, ASSISTANT, USER)
#: A turn is role (system, user, assistant, other) * 3 + state (sound, truncated, must go); GAP fills up the last block.
GAP, BLOCK = 12, 3
ROLES, SOUND, CUT, GONE = "sua", 0, 1, 2


def _kept(role: int, state: int) -> int | None:
    """State after keeping a turn of ``role``, or None if it may not follow."""
    if role == 0:
        return SYSTEM if state == START else None
    return NEXT[state] if role < 3 and NEXT[state] == role + 1 else None


def _before(costs: tuple[int, ...], turn: int) -> tuple[int, ...]:
    """Costs to go ahead of a turn, given those behind it."""
    if turn == GAP:
        return costs
    role, fault = divmod(turn, 3)
    best = [DELETE + c for c in costs]
    if fault != GONE:
        for state in range(4):
            kept = _kept(role, state)
            ways = [REROLE + costs[NEXT[state]]] + ([costs[kept]] if kept is not None else [])
            best[state] = min(best[state], min(ways) + TRUNCATED * (fault == CUT))
    return _inserted(best)


def _inserted(costs: list[int]) -> tuple[int, ...]:
    for _ in range(2):
        costs = [min(c, INSERT + costs[NEXT[state]]) for state, c in enumerate(costs)]
    return tuple(costs)


#: Costs to go at the end: nothing and an assistant's turn may end a conversation.
END = _inserted([0, 99, 99, 0])


@lru_cache(maxsize=1)
def block_tables() -> tuple[list[tuple[int, ...]], np.ndarray, np.ndarray]:
    """All cost vectors less their least value, and for each vector and block the one ahead of the block and what it adds."""
    vectors, number, steps = [END], {END: 0}, []
    for vector in vectors:  # grows while it is read
        row = []
        for turn in range(GAP + 1):
            costs = _before(vector, turn)
            least = min(costs)
            ahead = tuple(c - least for c in costs)
            if ahead not in number:
                number[ahead] = len(vectors)
                vectors.append(ahead)
            row.append((number[ahead], least))
        steps.append(row)
    single = np.array(steps)
    ahead, added = np.arange(len(vectors))[:, None], np.zeros((len(vectors), 1), int)
    for _ in range(BLOCK):  # one more turn in front of the block
        step = single[ahead]
        ahead, added = (step[..., k].transpose(0, 2, 1).reshape(len(vectors), -1) + more for k, more in ((0, 0), (1, np.tile(added, GAP + 1))))
    return vectors, ahead, added


@lru_cache(maxsize=1 << 16)
def _expand(state: int, after: tuple[int, ...], turns: tuple[int, ...]) -> tuple[int, tuple[str, ...]]:
    """State after a block and the edits of its turns, of cheapest ones those that sort first."""
    behind = [after]
    for turn in reversed(turns):
        behind.append(_before(behind[-1], turn))
    edits = []
    for place, turn in enumerate(turns):
        if turn == GAP:
            continue
        own, to_go, done = "", behind[-1 - place][state], behind[-2 - place]
        role, fault = divmod(turn, 3)
        extra = TRUNCATED * (fault == CUT)
        while own[-1:] not in ("D", "K", "u", "a"):
            new, kept = NEXT[state], _kept(role, state)
            if to_go == DELETE + done[state]:
                own += "D"
            elif to_go == INSERT + behind[-1 - place][new]:
                own, state, to_go = own + "ua"[new - USER].upper(), new, to_go - INSERT
            elif fault != GONE and kept is not None and to_go == extra + done[kept]:
                own, state = own + "K", kept
            else:
                own, state = own + "ua"[new - USER], new
        edits.append(own)
    return state, tuple(edits)


def cheapest_edits(turns: np.ndarray) -> tuple[int, list[str], str]:
    """Cost, the edits of each turn, and what is added behind the last.

    An edit is D (delete), K (keep), u or a (rename to user or assistant); U and A
    before it are empty turns put in front.
    """
    vectors, ahead, added = block_tables()
    padded = np.full(-(-len(turns) // BLOCK) * BLOCK, GAP)
    padded[:len(turns)] = turns
    blocks = padded.reshape(-1, BLOCK)
    cost, vector, after = 0, 0, []
    for block in (blocks @ ((GAP + 1) ** np.arange(BLOCK)[::-1])).tolist()[::-1]:
        after.append(vector)
        cost += int(added[vector, block])
        vector = int(ahead[vector, block])
    cost += vectors[vector][START]
    state, edits = START, []
    for block in map(tuple, blocks.tolist()):
        state, own = _expand(state, vectors[after.pop()], block)
        edits += own
    tail = ""
    while END[state]:
        state = NEXT[state]
        tail += "UA"[state - USER]
    return cost, edits, tail
