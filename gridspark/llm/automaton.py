"""Deterministic automata for sets of regular expressions, scanned over many texts at once.

Expressions are compiled to one automaton by subset construction and merged
to the fewest states; each state knows which rules accept there.  Scanning
steps many lanes of text together with array lookups.  A lane guesses the
state it begins in; as almost every state forgets the past within a few
bytes, only few lanes have to be repeated with the state that the lane before
really ended in.
"""

from __future__ import annotations

import re._constants as c
import re._parser as parser

import numpy as np

LANE = 512


class _Nfa:
    """Thompson construction over the standard library's parsed expressions, on bytes."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.free: list[list[int]] = []  # moves without input
        self.moves: list[tuple[frozenset[int], int] | None] = []

    def node(self) -> int:
        self.free.append([])
        self.moves.append(None)
        return len(self.free) - 1

    def _bytes(self, items: list, ignore_case: bool) -> frozenset[int]:
        found: set[int] = set()
        negated = False
        for op, value in items:
            if op is c.NEGATE:
                negated = True
            elif op is c.LITERAL:
                found.add(value)
            elif op is c.RANGE:
                found.update(range(value[0], value[1] + 1))
            else:
                raise ValueError(f"not supported in a byte class: {op}")
        if ignore_case:
            found |= {ord(chr(x).swapcase()) for x in found if x < 128 and chr(x).isalpha()}
        return frozenset(range(256)) - found if negated else frozenset(found)

    def build(self, parsed: list, start: int, ignore_case: bool) -> int:
        """Append an expression behind a node; returns the node behind it."""
        for op, value in reversed(parsed) if self.backwards else parsed:
            if op in (c.LITERAL, c.NOT_LITERAL, c.IN):
                items = value if op is c.IN else [(c.LITERAL, value)] + ([(c.NEGATE, None)] if op is c.NOT_LITERAL else [])
                end = self.node()
                self.moves[start] = (self._bytes(items, ignore_case), end)
                start = end
            elif op is c.SUBPATTERN:
                start = self.build(list(value[3]), start, ignore_case)
            elif op is c.BRANCH:
                end = self.node()
                for branch in value[1]:
                    first = self.node()
                    self.free[start].append(first)
                    self.free[self.build(list(branch), first, ignore_case)].append(end)
                start = end
            elif op is c.MAX_REPEAT:
                least, most, body = value
                for _ in range(least):
                    start = self.build(list(body), start, ignore_case)
                if most is c.MAXREPEAT:
                    loop, end = self.node(), self.node()
                    self.free[start] += [loop, end]
                    self.free[self.build(list(body), loop, ignore_case)] += [loop, end]
                    start = end
                else:
                    end = self.node()
                    for _ in range(most - least):
                        self.free[start].append(end)
                        first = self.node()
                        self.free[start].append(first)
                        start = self.build(list(body), first, ignore_case)
                    self.free[start].append(end)
                    start = end
            else:
                raise ValueError(f"not supported in a rule: {op}")
        return start


class Automaton:
    """All rules in one table of moves.

    `rules` are (expression, ignore letter case).  With `anywhere` a match may
    begin at any byte; with `backwards` texts are read from their end, so that
    states accept where a match begins.
    """

    def __init__(self, rules: list[tuple[str, bool]], anywhere: bool, backwards: bool):
        nfa = _Nfa(backwards)
        root = nfa.node()
        accepts: dict[int, int] = {}
        for i, (rule, ignore_case) in enumerate(rules):
            first = nfa.node()
            nfa.free[root].append(first)
            end = nfa.build(list(parser.parse(rule)), first, ignore_case)
            accepts[end] = accepts.get(end, 0) | 1 << i
        # Bytes that no rule tells apart share a class.
        signature = np.zeros(256, object)
        for k, move in enumerate(m for m in nfa.moves if m):
            for b in move[0]:
                signature[b] |= 1 << k
        _, example, self.classes = np.unique(signature.astype(str), return_index=True, return_inverse=True)
        self.classes = self.classes.astype(np.uint8)

        def closure(nodes: set[int]) -> frozenset[int]:
            todo, found = list(nodes), set(nodes)
            while todo:
                for n in nfa.free[todo.pop()]:
                    if n not in found:
                        found.add(n)
                        todo.append(n)
            return frozenset(n for n in found if nfa.moves[n] or n in accepts)

        begin = closure({root})
        number, sets, table = {begin: 0}, [begin], []
        for nodes in sets:
            row = []
            for b in example:
                after = closure({nfa.moves[n][1] for n in nodes if nfa.moves[n] and b in nfa.moves[n][0]})
                after = after | begin if anywhere else after
                if after not in number:
                    number[after] = len(sets)
                    sets.append(after)
                row.append(number[after])
            table.append(row)
        moves = np.array(table)
        rules_at = np.array([sum({accepts[n] for n in nodes if n in accepts}) for nodes in sets])
        # Merge states that agree on their rules and, step by step, on the groups they move to.
        _, group = np.unique(rules_at, return_inverse=True)
        while True:
            _, first, finer = np.unique(np.column_stack([group, group[moves]]), axis=0, return_index=True, return_inverse=True)
            finer = finer.ravel()
            if finer.max() == group.max():
                break
            group = finer
        order = np.argsort(first)
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        group = rank[finer]
        self.width = len(example)
        self.moves = (group[moves[first[order]]] * self.width).astype(np.int32)
        self.rules = rules_at[first[order]]
        self.flat = self.moves.ravel()
        self.rules_at = np.repeat(self.rules, self.width).astype(np.uint32)
        self._plain = (self.flat.tolist(), self.classes.tolist(), self.rules_at.tolist())  # for steps one by one
        dead = np.flatnonzero((self.moves == (np.arange(len(self.moves)) * self.width)[:, None]).all(axis=1) & (self.rules == 0))
        self.dead = int(dead[0]) * self.width if len(dead) else -1

    def scan(self, data: np.ndarray) -> np.ndarray:
        """The rules that accept behind each byte, as bit sets."""
        n = len(data)
        lanes = max(1, -(-n // LANE))
        symbols = np.zeros(lanes * LANE, np.uint8)
        symbols[:n] = self.classes[data]
        columns = np.ascontiguousarray(symbols.reshape(lanes, LANE).T)
        states = np.empty((LANE, lanes), np.int32)
        state = np.zeros(lanes, np.int32)
        for i in range(LANE):
            state = states[i] = self.flat[state + columns[i]]
        begin = np.zeros(lanes, np.int32)
        while True:
            real = np.concatenate([[0], states[-1, :-1]]).astype(np.int32)
            todo = np.flatnonzero(real != begin)
            if not len(todo):
                break
            begin, state = real, real[todo]
            for i in range(LANE):
                state = self.flat[state + columns[i, todo]]
                differs = states[i, todo] != state
                todo, state = todo[differs], state[differs]
                if not len(todo):
                    break
                states[i, todo] = state
        return self.rules_at[states].T.reshape(-1)[:n]

    def longest(self, data: bytes, start: int) -> int:
        """The end of the longest match that begins at `start`, or -1."""
        state, end = 0, -1
        moves, classes, rules = self._plain
        for i in range(start, len(data)):
            state = moves[state + classes[data[i]]]
            if state == self.dead:
                break
            if rules[state]:
                end = i + 1
        return end
