"""Deep-shallow suffix sorting: multikey quicksort first, blind tries for what long common prefixes leave."""

from __future__ import annotations

#: Bytes compared at a time, and bytes after which a group goes to a blind trie.
STEP, SHALLOW = 8, 32


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    size = min(len(a), len(b))
    difference = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (difference.bit_length() + 7) // 8


def trie_order(strings: list[bytes], group: list[int]) -> list[int]:
    """Order a group by inserting its strings into a blind trie.

    An inner node only holds the position where its strings part; a leaf holds
    the members of one string.  A new string follows its bytes at those
    positions to some leaf, whose common prefix with it tells where it belongs.
    """
    label = lambda s, position: s[position] if position < len(s) else -1
    root: list = [group[0]]
    for member in group[1:]:
        string, node = strings[member], root
        while isinstance(node, tuple):
            position, children = node
            node = children.get(label(string, position)) or next(iter(children.values()))
        other = strings[node[0]]
        same = common_prefix(string, other)
        if same == len(string) == len(other):
            node.append(member)
            continue
        above, node = None, root
        while isinstance(node, tuple) and node[0] < same:
            above, node = node, node[1][label(string, node[0])]
        if isinstance(node, tuple) and node[0] == same:
            node[1][label(string, same)] = [member]
            continue
        split = same, {label(other, same): node, label(string, same): [member]}
        if above is None:
            root = split
        else:
            above[1][label(string, above[0])] = split
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        if isinstance(node, tuple):
            stack += [node[1][k] for k in sorted(node[1], reverse=True)]
        else:
            order += node
    return order


def sort_suffixes(strings: list[bytes], depth: int = 0) -> tuple[list[int], list[int]]:
    """Order of the strings, and each one's common prefix with the one before it (-1 for the first).

    The first ``depth`` bytes are known to be equal.
    """
    order: list[int] = []
    stack = [(list(range(len(strings))), depth)]
    while stack:
        group, at = stack.pop()
        if len(group) < 2:
            order += group
        elif at - depth >= SHALLOW:
            order += trie_order(strings, group)
        else:
            parts = [strings[i][at : at + STEP] for i in group]
            pivot = parts[len(parts) // 2]
            less, same, more = [], [], []
            for i, part in zip(group, parts, strict=True):
                (less if part < pivot else same if part == pivot else more).append(i)
            if len(pivot) < STEP:  # the strings end here and are equal
                stack.append((more, at))
                stack += [([i], at) for i in same]
            else:
                stack += [(more, at), (same, at + STEP)]
            stack.append((less, at))
    return order, [-1, *[common_prefix(strings[a], strings[b]) for a, b in zip(order[:-1], order[1:], strict=True)]][: len(order)]
